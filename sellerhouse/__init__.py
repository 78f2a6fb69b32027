"""Seller performance and order fulfillment warehouse for an online marketplace, on Spark."""

__version__ = "0.1.0"
