"""Analytical DataFrame transformations built on itemset mining."""
