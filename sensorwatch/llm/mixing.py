"""Mixing sources to target weights: how often each document enters a training mix.

Sources get their targets by weight, but none more than a set multiple of its size; what they can't
take goes to the others by weight.  The ratio of target to size is a source's repetition rate: each
document enters floor(rate) times, and once more with a probability equal to the fraction, drawn from
a seeded hash of its id so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.quality import words_of
from sensorwatch.llm.storage import stored
from sensorwatch.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``target`` for each row (source, source_size), one row per source.

    Sources in code point order, null last, get ``weights`` in turn and split ``share`` times the sum
    of all sizes.  A target is the lesser of its cap, ``most`` times the size, and its weight times one
    level for all.  Passing the sources by cap per weight, the level that remains for the others rises
    as long as sources fill up and falls after that, so the level sought is the highest one.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn % len(weights)))
    capped = weighed.withColumn("cap", F.lit(most) * F.col("source_size"))
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    left = F.lit(share) * F.sum("source_size").over(everything) - before("cap")
    level = F.max(F.col("left") / F.col("weights_left")).over(everything)
    return (capped.withColumn("left", left)
            .withColumn("weights_left", F.sum("weight").over(everything) - before("weight"))
            .select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target")))


def mix_sources(documents: DataFrame, keep: list[str], id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", seed: int = SEED) -> DataFrame:
    """One row per document: ``row`` (struct of the columns in ``keep``), size, source_size, target, copies.

    Size is the number of words between white space; a null text has none.  A null source is a source.
    Rows with one id are drawn alike; a row without an id is drawn by its text.
    """
    draw = F.xxhash64(F.lit(seed), F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column)))
    sized = stored(documents.select(
        F.struct(*keep).alias("row"), F.col(source_column).alias("source"),
        F.size(words_of(F.col(text_column))).cast("long").alias("size"), draw.alias("draw")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    chance: Column = F.pmod("draw", F.lit(1 << 40)) / (1 << 40)
    joined = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return joined.select("row", "size", "source_size", "target", (
        F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).alias("copies"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as its source's rate has it, with its own columns."""
    return mix_sources(documents, documents.columns).where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, and its source's size and target."""
    return mix_sources(read_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
