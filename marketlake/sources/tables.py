"""Read the staged feeds, replies and watchlist with their declared schemas.

A table is either a single Parquet file ``<root>/<name>.parquet`` or a folder of
that name, possibly partitioned by entity and event date as staging writes it.
Passing the schema avoids inference, which would, for example, turn a partition
value such as ``007`` into the number 7.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.feeds import TABLE_SCHEMAS
from marketlake.session import ensure_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table under ``root`` with its fixed schema, columns in schema order."""
    ensure_utc(spark)
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*schema.fieldNames())
