"""Statistical models of demand, prices and lateness.

Each model scans the orders once, aggregates by store, product or time, and fits on the aggregates
in Spark. Iterative fits carry only a fixed number of parameters between iterations.
"""
