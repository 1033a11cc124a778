"""Raw JSON scans and attribute fingerprints."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.operators.scd2 import attribute_fingerprint

SCHEMA = StructType([StructField("id", StringType()), StructField("n", LongType())])


def test_fingerprint_ignores_time_and_tells_null_from_empty(spark):
    df = spark.createDataFrame(
        [("a", "2024-01-01", "x"), ("a", "2024-01-02", "x"), ("a", "2024-01-03", ""), ("a", "2024-01-04", None)],
        "k string, ts string, name string",
    )
    hashes = {r.ts: r.scd_hash for r in attribute_fingerprint(df, "k", ["name"]).collect()}
    assert hashes["2024-01-01"] == hashes["2024-01-02"]
    assert len({hashes["2024-01-01"], hashes["2024-01-03"], hashes["2024-01-04"]}) == 3
