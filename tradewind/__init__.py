"""tradewind: marketplace analytics on Spark.

Loads raw marketplace exports (orders, order lines, payments, reviews, products,
customers, sellers, zip coordinates, category names and two document collections),
conforms them into a warehouse, and answers sales, delivery, segment, rating,
catalog, search, profiling and integrity questions as DataFrame jobs.
"""

__all__ = ["session"]
