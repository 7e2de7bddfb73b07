"""martlake: an e-commerce lakehouse built on Spark.

Marketplace source tables (orders, buyers, items, payments, reviews, products,
sellers, categories and geolocation) are landed in a bronze layer, cleaned into
silver, modelled as a star schema in gold and widened into a platinum sales mart.
Reports, table profiling, versioned table changes, review sentiment and
recency/frequency/monetary customer segmentation run on top, all as DataFrame,
Spark SQL, Spark ML and Structured Streaming jobs.
"""

__version__ = "0.1.0"
