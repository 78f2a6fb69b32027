"""Seller, product, delivery and buyer analytics built on the star schema.

Parameters named ``lines`` expect the order line fact table. Analyses that need order columns not
denormalized into that table document this and take the wider ``sellerhouse.model.star.order_lines``.
"""
