"""Reports on cost, providers, members and fraud.

Unless documented otherwise, ``claims`` has one row per claim, and ``members`` and
``providers`` have one row per non-null id. Null amounts are treated as 0 in totals.
"""
