"""Statistical models of the workload.

Spark aggregates the tables into counts per tenant, category or period. The models are fitted to
these aggregates, so the cost of fitting does not grow with the number of input rows.
"""
