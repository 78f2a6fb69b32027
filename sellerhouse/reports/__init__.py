"""Self-service reports on the seller mart and fact tables, for single or batched requests."""
