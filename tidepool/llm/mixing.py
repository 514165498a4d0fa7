"""Mix sources to target weights by temperature.

Source shares p become weights in proportion to p ** exponent.  The exponent is
bisected between 1 (natural shares) and 0 (equal weights) to the flattest mix
that repeats no source more than allowed, or to a wanted entropy.  The weights
are then realised: every source is cut into blocks, each pass over a source
takes its blocks in a new order, and the last pass ends where the source's
token budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import store
from tidepool.session import run_folder

MAX_REPEATS, BLOCK_TOKENS = 1.25, 1 << 18
#: Halvings of the exponent's interval per pass over the source table, and passes.
HALVINGS, PASSES = 5, 4


def mixing_exponent(sources: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> float:
    """Bisect the exponent over ``sources`` (``share``, positive, summing to 1).

    With ``entropy`` (in nats) the result is the largest exponent whose weights
    reach it; otherwise it is the smallest one under which a corpus-sized
    budget repeats no source more than ``max_repeats`` times.  A target out of
    reach gives the nearest end of the interval.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        width = (high - low) / 2**HALVINGS
        points = [low + i * width for i in range(2**HALVINGS + 1)]
        powers = [F.pow("share", F.lit(t)) for t in points]
        sums = sources.agg(
            F.min("share"), F.array(*map(F.sum, powers)), F.array(*(F.sum(p * F.log("share")) for p in powers))
        ).first()
        if sums[0] is None:
            return 1.0

        def flat_enough(i: int, sums=sums, points=points) -> bool:
            """Whether the exponent may still grow (entropy) or has to (repeats)."""
            smallest, total, logs = sums[0], sums[1][i], sums[2][i]
            if entropy is None:
                return smallest ** (points[i] - 1) / total > max_repeats
            return math.log(total) - points[i] * logs / total >= entropy

        first, last = 0, 2**HALVINGS
        if not flat_enough(first):
            return low
        while last - first > 1:
            middle = (first + last) // 2
            first, last = (middle, last) if flat_enough(middle) else (first, middle)
        low, high = points[first], points[last]
    return high if entropy is None else low


def _with_running_totals(blocks: DataFrame) -> DataFrame:
    """Add each block's ``place`` in its pass over a source, and the tokens ``before`` it.

    A large source has more blocks than one task should sort.  They are cut by
    ``order`` into about as many stretches as a stretch has blocks; totals run
    inside stretches, and over one row per stretch.
    """
    cut = blocks.withColumn("stretch", F.floor((F.col("order") / 2.0**64 + 0.5) * F.ceil(F.sqrt("blocks"))))
    whole = Window.partitionBy("source", "epoch").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = cut.groupBy("source", "epoch", "stretch").agg(F.count("*").alias("n"), F.sum("size").alias("tokens_here")).select(
        "source", "epoch", "stretch",
        F.coalesce(F.sum("n").over(whole), F.lit(0)).alias("places"), F.coalesce(F.sum("tokens_here").over(whole), F.lit(0)).alias("passed"),
    )
    inside = Window.partitionBy("source", "epoch", "stretch").orderBy("order", "block").rowsBetween(Window.unboundedPreceding, 0)
    return (
        cut.withColumn("place", F.row_number().over(inside))
        .withColumn("before", F.sum("size").over(inside) - F.col("size"))
        .join(earlier, ["source", "epoch", "stretch"])
        .withColumn("place", F.col("place") + F.col("places"))
        .withColumn("before", F.col("before") + F.col("passed"))
    )


def mix_sources(
    docs: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 0
) -> DataFrame:
    """Draw a corpus-sized mix from ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc`` (the whole row, whatever its columns), ``source``,
    ``epoch`` (which pass over the source, from 0), ``place`` (the block's
    place in that pass) and ``n_tokens``.  A document occurs once per pass that
    reaches it, so over-weighted sources repeat and under-weighted ones are cut
    at their budget.

    Tokens are runs of non-space characters, at least one per document, also
    for null and empty texts.  A null source counts as the source ``''``.
    Repeated rows are drawn each on their own.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mixing")
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        # With the text, as many rows may share an id or have none.
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"),
        F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(1)), F.lit(1)).cast("long").alias("n_tokens"),
    )
    measured = store(rows.select("source", "draw", "n_tokens"), f"{folder}/measured")
    totals = measured.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    corpus = totals.agg(F.sum("tokens")).first()[0] or 1
    sources = store(totals.withColumn("share", F.col("tokens") / corpus), f"{folder}/sources")
    exponent = mixing_exponent(sources, max_repeats, entropy)
    mass = sources.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    budgets = sources.select(
        "source", "tokens", F.round(F.pow("share", F.lit(exponent)) / mass * corpus).cast("long").alias("budget"),
        F.ceil(F.col("tokens") / block_tokens).alias("blocks"),
    )

    block = F.expr("pmod(draw, blocks)").alias("block")
    sized = measured.join(budgets, "source").groupBy("source", block, "tokens", "budget").agg(F.sum("n_tokens").alias("size"))
    shuffled = (
        sized.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("greatest(budget - 1, 0) div tokens"))))
        .withColumn("order", F.xxhash64("block", "epoch", F.lit(seed)))
    )
    passes = _with_running_totals(shuffled.join(budgets.select("source", "blocks"), "source"))
    passes = (
        passes.withColumn("left", F.col("budget") - F.col("epoch") * F.col("tokens") - F.col("before"))
        .where("left > 0")
        .select("source", "block", "epoch", "place", "size", "left")
    )
    passes = store(passes, f"{folder}/passes")
    drawn = rows.join(budgets.select("source", "blocks"), "source").withColumn("block", block).join(passes, ["source", "block"])
    in_block = Window.partitionBy("source", "block", "epoch").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        drawn.where("left < size")
        .withColumn("through", F.sum("n_tokens").over(in_block))
        .where("through - n_tokens < left")
    )
    result = ["doc", "source", "epoch", "place", "n_tokens"]
    return drawn.where("left >= size").select(result).unionByName(cut.select(result))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as rows of ``docs``; a document drawn in several passes is repeated."""
    return mix_sources(docs).select("doc.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of the ``documents`` table: which documents each pass over a source takes."""
    mixed = mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return mixed.select("doc.doc_id", "source", "epoch", "place", "n_tokens")
