"""DataFrame transformations that build the star schema and the seller mart."""
