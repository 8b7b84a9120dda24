"""Frequent itemset mining and support counting.

:mod:`baskets` groups rows into baskets, :mod:`coding` encodes them as integer arrays, and
:mod:`search` mines the frequent itemsets. :mod:`frequent` orchestrates these steps, and
:mod:`containment` counts support for caller-supplied itemsets.
"""
