"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents, repeated as often as the mix may
use them.  A document's virtual finish time is the number of its source's words
up to and including it, divided by the source's target, so all sources reach
their targets at time 1 however different their sizes are.  The mix takes
documents in order of finish time until the total budget is spent.

Running totals are computed in two levels: within buckets of a uniform hash, and
over the bucket totals.  A source holding most of all documents is thereby spread
over as many tasks as its size asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.sources.storage import materialize, run_dir
from tillroll.sources.tables import read_named

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
BUCKET_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple = WEIGHTS, budget_share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Target words of every source: ``(source, source_size, target)`` from ``sizes(source, size)``.

    The budget, ``budget_share`` of all words, is shared by weight.  Weights are
    dealt out cyclically in code-point order of the source names, NULL last.  No
    target exceeds ``max_repeats`` times its source; what that cuts off goes to
    the others by weight.  The equal share per weight unit at which the capped
    and the open targets add up to the budget is found in one pass over the
    sources ordered by capacity per weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    tight = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.col("capped")
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "weight",
            F.element_at(
                F.array(*(F.lit(float(w)) for w in weights)),
                ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"),
            ),
        )
        .withColumn("capacity", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("ratio", F.col("capacity") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
        .withColumn("full_before", F.sum("capacity").over(tight) - F.col("capacity"))
        .withColumn(
            "weight_left",
            F.sum("weight").over(everything) - F.sum("weight").over(tight) + F.col("weight"),
        )
        .withColumn(
            "capped",
            F.col("ratio") * F.col("weight_left") + F.col("full_before") <= F.col("budget"),
        )
    )
    open_budget = F.col("budget") - F.sum(F.when(capped, F.col("capacity")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).over(everything)
    return sources.select(
        "source",
        "source_size",
        F.when(capped, F.col("capacity"))
        .otherwise(F.least(F.col("capacity"), F.col("weight") * open_budget / open_weight))
        .alias("target"),
    )


def _queued(sizes: DataFrame, targets: DataFrame, bits: int, seed: int) -> DataFrame:
    """Words of its source up to and including each document, in shuffled order."""
    order = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    shuffled = sizes.withColumn("place", order).withColumn(
        "bucket", F.shiftright("place", 63 - bits)
    )
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size")
    earlier = Window.partitionBy("source").orderBy("bucket")
    starts = shuffled.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of_source"),
        F.col("bucket").alias("of_bucket"),
        (F.sum("words").over(earlier) - F.col("words")).alias("start"),
    )
    running = shuffled.withColumn(
        "inside", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    )
    goals = targets.withColumnRenamed("source", "target_source")
    return (
        running.join(
            starts,
            F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")),
        )
        .join(goals, F.col("source").eqNullSafe(F.col("target_source")))
        .select(
            "doc_id", "source", "size", "source_size", "target", "place",
            (F.col("start") + F.col("inside")).alias("queued"),
        )
    )


def mix(
    sizes: DataFrame,
    weights: tuple = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 11,
) -> DataFrame:
    """What the mix takes of every document, from ``sizes(doc_id, source, size)``.

    Returns ``(doc_id, size, source, source_size, target, taken)``, where
    ``taken`` is ``size`` times the number of passes in which the document was
    reached (0 to ``max_repeats``).  Documents are taken whole, so a source may
    miss its target by about one document.  The result depends only on the rows
    and the seed, not on their partitioning.  Documents without words are never
    taken; an empty table gives an empty result.
    """
    folder = run_dir(sizes.sparkSession, "mixing")
    rows = sizes.count()
    bits = max(0, (rows // BUCKET_ROWS).bit_length())
    targets = materialize(source_targets(sizes, weights, budget_share, max_repeats), f"{folder}/targets")
    queue = materialize(_queued(sizes, targets, bits, seed), f"{folder}/queue")

    def finish(passed) -> Column:
        return (F.col("queued") + passed * F.col("source_size")) / F.col("target")

    def turn(passed) -> Column:
        """Position in the mix: finish time, with ties broken by the row itself."""
        return F.struct(
            finish(passed).alias("finish"), "source", "place", "doc_id", passed.cast("int").alias("pass"), "size"
        )

    with_words = queue.where("size > 0 AND target > 0")
    copies = with_words.select(
        F.explode(F.array(*(turn(F.lit(p)) for p in range(max_repeats)))).alias("turn")
    )
    # Finish times up to 1 are spread evenly; later ones are folded into (1, 2).
    time = F.col("turn.finish")
    slices = copies.withColumn(
        "slice", F.floor(F.when(time <= 1, time).otherwise(2 - 1 / time) * (1 << bits + 1))
    )
    budget = F.lit(float(budget_share)) * F.sum("source_size")
    spent = (
        slices.groupBy("slice")
        .agg(F.sum("turn.size").alias("words"))
        .withColumn("total", F.sum("words").over(Window.orderBy("slice")))
        .crossJoin(F.broadcast(targets.agg(budget.alias("budget"))))
    )
    last = spent.where("total > budget").agg(F.min_by(F.struct("slice", (F.col("total") - F.col("words")).alias("before"), "budget"), "slice").alias("cut"))
    inside = (
        slices.join(F.broadcast(last), F.col("slice") == F.col("cut.slice"))
        .withColumn("total", F.col("cut.before") + F.sum("turn.size").over(Window.orderBy("turn")))
        .agg(F.min(F.when(F.col("total") > F.col("cut.budget"), F.col("turn"))).alias("first_out"))
    )
    taken = sum(
        (F.when(F.col("first_out").isNull() | (turn(F.lit(p)) < F.col("first_out")), F.col("size")).otherwise(0))
        for p in range(max_repeats)
    )
    return queue.crossJoin(F.broadcast(inside)).select(
        "doc_id", "size", "source", "source_size", "target",
        F.when((F.col("size") > 0) & (F.col("target") > 0), taken).otherwise(0).cast("long").alias("taken"),
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)`` with the number of words of each text, stored for reuse."""
    counted = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return materialize(counted, f"{run_dir(docs.sparkSession, 'sizes')}/documents")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as many times as the mix takes it.

    Rows that share an id are taken equally often.  Columns may have any names.
    """
    taken = (
        mix(document_sizes(docs), **options)
        .where("taken > 0")
        .groupBy(F.col("doc_id").alias("mixed_id"))
        .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    )
    whole = docs.select(F.struct(*docs.columns).alias("document"))
    return (
        whole.join(taken, F.col("document.doc_id").eqNullSafe(F.col("mixed_id")))
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("document.*")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of 150 % of the corpus, weighted 3 : 1 : 2 over the sources."""
    return mix(document_sizes(read_named(spark, root, "documents"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
