"""faultline: telecom service-operations analytics on Spark.

Shapes order, fault-ticket and engineer-visit records into a seven-table star
schema, validates and loads it, and reports SLA compliance, monthly order
trends, engineer performance and repeat faults, as published views, dashboard
datasets and continuously updated streams.
"""

__version__ = "0.1.0"
