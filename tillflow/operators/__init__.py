"""DataFrame transformations.

All operators assume heavy data skew: a single store, order id or day may account for a third of all
rows. Rows are therefore pre-aggregated before a shuffle, and window functions only run over
aggregates whose size is bounded by the calendar or a value range.
"""
