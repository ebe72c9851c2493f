"""DataFrame-to-DataFrame transformations.

A *series* is the rows of one ``code`` with at most one row per ``date``. Its length is bounded by
the number of calendar days, so series operators shuffle once by code and reuse that partitioning
for all window functions. Raw landed data has no such bound: it is deduplicated to one row per key
by aggregation before any window function is applied.
"""
