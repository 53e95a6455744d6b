"""tillroll: retail order analytics as Spark DataFrame jobs.

Reports, data-quality checks, table layouts and streaming jobs over six
tables (categories, products, stores, customers, shop_orders, order_items).
Every report is a function ``report(spark, source)`` where ``source`` is a
folder of Parquet tables or a :class:`tillroll.sources.tables.Tables` bundle,
and returns a lazy DataFrame.
"""
