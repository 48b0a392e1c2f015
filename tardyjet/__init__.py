"""tardyjet: flight punctuality analytics on Spark.

Raw on-time flight rows and carrier/airport lookups go in; enriched Parquet tables,
punctuality metrics, rankings, data-quality checks, network and streaming jobs come
out. Every operator is a DataFrame-to-DataFrame function built from native Spark
expressions; jobs in ``tardyjet.plans`` and ``tardyjet.streaming`` wire them to paths.
"""
