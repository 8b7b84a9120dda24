"""Models learned from baskets and their frequent itemsets."""
