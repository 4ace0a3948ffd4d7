"""shopstream: real-time e-commerce activity analytics on Spark.

App log posts and the shop database's change feed go in; daily active devices,
masked orders, coupon-abuse alerts, wide sale rows and dashboard reports come
out. Every job is a DataFrame -> DataFrame function, so the same logic runs over
stored tables in batch and over streams with Structured Streaming.
"""

DEFAULT_ZONE = "UTC"
