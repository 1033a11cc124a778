"""Dense surrogate keys 1..N in a global order, without a single-partition sort of the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _nulls_first_bucket(col: Column) -> Column:
    """A never-null, order-preserving stand-in for ``col`` that sorts nulls first."""
    return F.struct(col.isNotNull().alias("present"), col.alias("value"))


def dense_keys(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column | None = None,
    nullable: bool = True,
    span: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``key`` = 1..N following ``order`` (ascending, nulls first).

    A global ``row_number()`` would move every row into one task. Instead rows
    are numbered inside buckets, where a bucket is a value that is monotone in
    the leading sort column (by default that column itself), and each bucket's
    offset comes from a running total over the per-bucket counts. That count
    table has one row per bucket, so its own ordered window is cheap; it is
    joined back on the bucket, which the numbering window already partitions
    by, so only the small side is shuffled for the join. With
    ``nullable=False`` the caller guarantees a non-null bucket, which is then
    used as is, so an input already partitioned by it is not shuffled again.
    Where there may be nearly as many buckets as rows, such as precise times,
    ``span`` groups them: a coarser function of the bucket that never decreases,
    such as its day. Totals then run within each span and over the spans, so no
    task sees more than one span's buckets.
    The input is read twice, once for the counts and once for the numbering;
    pass a saved input (``marketlake.session.materialize``) when it is costly.
    """
    lead = F.col(order[0])
    b = bucket if bucket is not None else lead
    if nullable:
        b = _nulls_first_bucket(b)
    staged = df.withColumn("_bucket", b)
    counts = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if span is None:
        offsets = counts.select("_bucket", before(Window.orderBy("_bucket")).alias("_offset"))
    else:
        counts = counts.withColumn("_span", span(F.col("_bucket")))
        spans = counts.groupBy("_span").agg(F.sum("_n").alias("_n"))
        starts = spans.select("_span", before(Window.orderBy("_span")).alias("_start"))
        inside = before(Window.partitionBy("_span").orderBy("_bucket"))
        offsets = counts.withColumn("_inside", inside).join(starts, "_span").select(
            "_bucket", (F.col("_start") + F.col("_inside")).alias("_offset")
        )
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = staged.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(offsets, "_bucket")
        .withColumn(key, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )
