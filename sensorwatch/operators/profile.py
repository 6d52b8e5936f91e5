"""Table profiles: distinct values per column, constant-column pruning, class balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _comparable(df: DataFrame, name: str) -> Column:
    """The column with NaN treated as NULL (floating columns only)."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def _sketchable(df: DataFrame, name: str) -> Column:
    """Integers and text as they are; other types as text (distinct values stay distinct)."""
    c = _comparable(df, name)
    if isinstance(df.schema[name].dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return c
    if isinstance(df.schema[name].dataType, T.StringType):
        return F.concat(F.lit("="), c)  # sketches skip empty text
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")


def distinct_profile(df: DataFrame, approx: bool = False, lg_config_k: int = 14) -> DataFrame:
    """Distinct non-null values of every column: ``(column_position, column_name, distinct_count)``.

    All columns are counted in one aggregation.  Exact counts use Spark's distinct
    aggregation, which de-duplicates each column's values map-side before the shuffle;
    ``approx`` merges one HyperLogLog sketch per column (2^``lg_config_k`` buckets, about
    0.8% relative error at 14) and never holds the values.
    """
    names = df.columns
    if approx:
        aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, n), lg_config_k)).alias(f"d{i}")
                for i, n in enumerate(names)]
    else:
        aggs = [F.count_distinct(_comparable(df, n)).alias(f"d{i}") for i, n in enumerate(names)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("column_position"), F.lit(n).alias("column_name"),
                              F.col(f"d{i}").cast("long").alias("distinct_count")) for i, n in enumerate(names)])
    return wide.select(F.inline(rows))


def prune_constant_columns(df: DataFrame, profile: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop columns with at most one distinct value; return the pruned table and kept names in order.

    The profile is one row per column of ``df`` (bounded by the schema), read to the driver.
    """
    counts = {r["column_name"]: r["distinct_count"] for r in profile.collect()}
    kept = [c for c in df.columns if counts.get(c, 0) > 1]
    return df.select(*[F.col(f"`{c}`") for c in kept]), kept


def category_balance(df: DataFrame, category: str, label: Column) -> DataFrame:
    """Rows per category text, its class id and its share of all rows."""
    counts = df.groupBy(F.col(f"`{category}`").alias("attack_category")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("attack_category", label.alias("label"), "rows", (F.col("rows") / total).alias("share"))
