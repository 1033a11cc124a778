"""Mix sources to target weights by weighted fair queueing.

Every document waits in its source's queue, in shuffled order, and is served at
its virtual finish time: the words its source has queued up to and including
it, divided by the source's target. Serving all queues in order of finish time
until the total budget is spent gives each source its share at every moment,
so any prefix of the mix is itself mixed to the target weights. A source whose
target exceeds its size queues up again, at most ``MAX_REPEATS`` times in all.

Running totals are taken per bucket of the shuffled order (and of finish time),
then shifted by the totals of the buckets before, so a source with a third of
all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.text import word_count
from marketlake.session import materialize

#: How often one document may appear in the mix.
MAX_REPEATS = 3
#: Documents per bucket of a source's queue, and copies per step of the common finish time. The steps
#: of all sources are summed up in one small table, so they are longer.
QUEUE_ROWS, STEP_ROWS = 1_000, 20_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source should contribute, from ``source`` and ``size`` of every document.

    Sources in code-point order, null last, weigh 1, 2, 3 and again 1, 2, 3. The
    targets share the words of all sources by weight; a target above
    ``MAX_REPEATS`` times its source stops there and the others share the rest.
    That is one common level, ``target = min(limit, level * weight)``, found by
    going through the sources in order of the level at which they stop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_stop.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
        .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("limit", F.col("source_size") * MAX_REPEATS)
        .withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("all_docs", F.sum("source_docs").over(everything))
        .withColumn(
            "level",
            (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest),
        )
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "source_docs", "target", "budget", "all_docs")
    )


def _running_total(rows: DataFrame, group: list[str], bucket: str, order: list[Column]) -> DataFrame:
    """Add ``upto``: the sum of ``size`` over a group's rows up to each row, ties included."""
    totals = rows.groupBy(*group, bucket).agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(
        *[F.col(g).alias(f"shift_{g}") for g in (*group, bucket)],
        F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("shift"),
    )
    same = F.lit(True)
    for name in (*group, bucket):
        same = same & rows[name].eqNullSafe(shifts[f"shift_{name}"])
    inside = Window.partitionBy(*group, bucket).orderBy(*order)
    return (
        rows.withColumn("inside", F.sum("size").over(inside))
        .join(shifts, same)
        .withColumn("upto", F.col("inside") + F.col("shift"))
        .drop("inside", "shift", *[f"shift_{g}" for g in (*group, bucket)])
    )


def mix_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``source`` and ``text`` and ignores other columns. Returns
    one row per input row: ``doc_id``, ``source``, ``size`` (its words; a null
    text has none), ``source_size``, ``target`` of its source, ``copies`` (0 to
    ``MAX_REPEATS``) and ``taken`` (``copies * size``). A null source is a source
    of its own. What a source is short of or beyond its target when the budget
    is spent is closed by one copy more or less of the best fitting document. The order is drawn from
    ``seed`` and the id, so the same table always gives the same mix. Documents
    without words are never taken; an empty table gives an empty plan.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = materialize(source_targets(sizes).withColumnRenamed("source", "of_source"))
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    place = F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))
    queued = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .drop("of_source")
        .withColumn("draw", F.shiftrightunsigned(draw, 1))
        .withColumn("part", F.floor(place * F.ceil(F.col("source_docs") / QUEUE_ROWS)))
    )
    queued = materialize(
        _running_total(queued, ["source"], "part", [F.col("draw"), F.col("doc_id"), F.col("size")])
    )

    finish = (F.col("again") * F.col("source_size") + F.col("upto")) / F.col("target")
    steps = F.greatest(F.lit(64), F.ceil(F.col("all_docs") / STEP_ROWS))
    served = (
        queued.where("size > 0")
        .select("*", F.explode(F.array(*[F.lit(i) for i in range(MAX_REPEATS)])).alias("again"))
        .select("size", "budget", finish.alias("finish"), F.floor(F.log(finish) * steps).alias("step"))
    )
    spent = _running_total(served, [], "step", [F.col("finish")])
    last = spent.where(F.col("upto") <= F.col("budget")).agg(F.max("finish").alias("last_finish"))

    in_time = sum(
        F.when(
            F.try_divide(F.lit(i) * F.col("source_size") + F.col("upto"), F.col("target")) <= F.col("last_finish"), 1
        ).otherwise(0)
        for i in range(MAX_REPEATS)
    )
    taken = materialize(
        queued.join(last).withColumn("copies", F.when(F.col("size") > 0, in_time).otherwise(0)).drop("last_finish")
    )
    lacking = taken.groupBy(F.col("source").alias("of_source")).agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("lack")
    )
    misfit = F.abs(F.abs("lack") - F.col("size"))
    movable = F.when(F.col("lack") > 0, F.col("copies") < MAX_REPEATS).otherwise(F.col("copies") > 0)
    closing = (
        taken.join(lacking, F.col("source").eqNullSafe(F.col("of_source")))
        .where(movable & (F.col("size") > 0) & (misfit < F.abs("lack")))
        .groupBy("of_source")
        .agg(F.min(F.struct(misfit.alias("misfit"), "upto", F.signum("lack").cast("int").alias("change"))).alias("best"))
        .select("of_source", "best.upto", "best.change")
        .withColumnRenamed("upto", "closing")
    )
    changes = (F.col("upto") == F.col("closing")) & (F.col("size") > 0)
    copies = F.col("copies") + F.when(changes, F.col("change")).otherwise(0)
    return (
        taken.join(closing, F.col("source").eqNullSafe(F.col("of_source")), "left")
        .withColumn("copies", copies)
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as ``mix_plan`` takes it, with all its columns."""
    plan = (
        mix_plan(docs, seed)
        .where("copies > 0")
        .groupBy(F.col("doc_id").alias("plan_id"), F.col("size").alias("plan_size"))
        .agg(F.min("copies").alias("plan_copies"))
    )
    own = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    return (
        own.join(plan, F.col("doc.doc_id").eqNullSafe(F.col("plan_id")) & (F.col("size") == F.col("plan_size")))
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("plan_copies").cast("int"))))
        .select("doc.*")
    )
