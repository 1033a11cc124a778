"""Market-data lake on Spark.

Validates raw price, candle, asset and exchange feeds, stages them as
partitioned Parquet, deduplicates and rolls them up, and publishes a star
schema with type-2 dimensions, point-in-time joins, wide reporting tables and
data-quality checks. Every step is a DataFrame function, so Catalyst plans the
whole pipeline and the work runs on executors.
"""

__version__ = "0.1.0"
