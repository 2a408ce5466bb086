"""marketlake: batch, incremental and report jobs for online-marketplace data on Apache Spark.

Raw marketplace exports (orders, lines, payments, reviews, customers, sellers, products,
geolocation, a wide order export and landed CSV feeds) are turned into cleaned silver tables,
gold analytics and parameterised reports. Every job is a chain of DataFrame operations, so
Catalyst plans it and it scales with the cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
