"""Name the staged feeds and the published marts in the session's SQL catalog.

``SELECT ... FROM dwh.fct_market_history`` then reads the published files; the
marts are not built again for a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.feeds import FEED_OF_TABLE, TABLE_SCHEMAS
from marketlake.plans.marts.model import CORE_TABLES, REPORTING_TABLES, Marts
from marketlake.plans.runs import publish_marts, published_run, read_published
from marketlake.session import ensure_utc, new_work_dir

STAGED, CORE, REPORTING = "stage", "dwh", "dwh_reporting"


def _name_files(spark: SparkSession, name: str, path: str, columns: list[str]) -> None:
    """Make ``name`` a view of exactly these columns of the Parquet table at ``path``."""
    chosen = ", ".join(f"`{column}`" for column in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {chosen} FROM parquet.`{path}`")


def register_tables(spark: SparkSession, staged_root: str, marts_root: str) -> list[str]:
    """Register the four staged feeds and the eleven published marts; returns their names.

    The views follow the run that is published now; register again after the next one.
    """
    ensure_utc(spark)
    run, names = published_run(spark, marts_root), []
    for schema in (STAGED, CORE, REPORTING):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for table, feed in FEED_OF_TABLE.items():
        names.append(f"{STAGED}.{feed}")
        _name_files(spark, names[-1], f"{staged_root.rstrip('/')}/{table}.parquet", TABLE_SCHEMAS[table].fieldNames())
    for schema, folder, tables in ((CORE, "core", CORE_TABLES), (REPORTING, "reporting", REPORTING_TABLES)):
        for table in tables:
            names.append(f"{schema}.{table}")
            _name_files(spark, names[-1], f"{run}/{folder}/{table}", read_published(spark, marts_root, table).columns)
    return names


def column_profile(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows and nulls of every column of the named tables, one aggregate per table."""
    profiles = None
    for name in names:
        schema, table = name.split(".")
        rows = spark.table(name)
        counts = rows.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array(
                *[F.struct(F.lit(c.lower()).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_values")) for c in rows.columns]
            ).alias("columns"),
        )
        part = counts.select(
            F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), "row_count", F.inline("columns")
        ).select("schema_name", "table_name", "column_name", "row_count", "null_values")
        profiles = part if profiles is None else profiles.unionByName(part)
    return profiles


def sql_catalog(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the marts, register all tables for SQL and profile every column but the calendar's."""
    marts_root = target or new_work_dir(spark, "catalog")
    publish_marts(spark, Marts.read(spark, root), marts_root)
    names = register_tables(spark, root, marts_root)
    return column_profile(spark, [name for name in names if name != f"{CORE}.dim_date"])
