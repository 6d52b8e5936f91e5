"""Jobs over the labelled flow table: class balance, splits, profiles, histograms, publishing, evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.operators import points as P
from sensorwatch.operators.network import score_rows
from sensorwatch.operators.plant import text_messages
from sensorwatch.operators.profile import category_balance, distinct_profile, prune_constant_columns
from sensorwatch.operators.splits import features_complete, is_test_row, one_hot
from sensorwatch.operators.telemetry import label_of
from sensorwatch.plans.device import deployed_network
from sensorwatch.schemas import FEATURES, TELEMETRY_TOPIC
from sensorwatch.session import materialize, scratch_path
from sensorwatch.sources.csv_exports import read_typed_csv, write_csv
from sensorwatch.sources.publishing import published
from sensorwatch.sources.tables import read_table

CATEGORY = "Attack_Category"
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_flows")


def labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", label_of(F.col(CATEGORY)))


def usable_rows(df: DataFrame) -> DataFrame:
    """Rows with an exact category spelling and all 25 features present and not NaN (repeats stay)."""
    return labelled(df).where(F.col("label").isNotNull() & features_complete())


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("is_test", is_test_row(F.col("Packet_num"), SPLIT_SEED, TEST_FRACTION))


def class_balance_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per attack category spelling, with its class id and share, to show balance and label noise."""
    return category_balance(flows(spark, data_dir), CATEGORY, label_of(F.col("attack_category")))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow row's part of the seeded 80/20 split, keyed by its capture counter."""
    df = flows(spark, data_dir)
    return df.select("Packet_num", F.when(is_test_row(F.col("Packet_num"), SPLIT_SEED, TEST_FRACTION), "test")
                     .otherwise("train").alias("split"))


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow row's fixed class id and length-3 indicator vector."""
    df = flows(spark, data_dir)
    label = label_of(F.col(CATEGORY))
    return df.select("Packet_num", F.col(CATEGORY).alias("attack_category"), label.alias("label"),
                     one_hot(label).alias("one_hot"))


def float_features(df: DataFrame) -> DataFrame:
    return df.withColumns({f: F.col(f).cast("float") for f in FEATURES})


def evaluate_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed network on the held-out flow rows: per class rows, correct and loss, plus overall accuracy and loss."""
    net = deployed_network(spark, data_dir)
    test = with_split(usable_rows(flows(spark, data_dir))).where("is_test")
    scored = score_rows(float_features(test), net)
    p_true = F.element_at(F.array("p0", "p1", "p2"), F.col("label") + 1)
    per = (scored.groupBy("label")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col("prediction") == F.col("label"), F.lit(1))).alias("correct"),
                F.sum(-F.log(F.greatest(p_true, F.lit(1e-7)))).alias("loss_sum")))
    everything = Window.partitionBy()
    return per.select("label", "rows", "correct", "loss_sum",
                      (F.sum("correct").over(everything) / F.sum("rows").over(everything)).alias("accuracy"),
                      (F.sum("loss_sum").over(everything) / F.sum("rows").over(everything)).alias("loss"))


def profile_and_prune_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every column; ``kept`` marks those that the profile of the pruned table still lists."""
    df = flows(spark, data_dir)
    profile = materialize(distinct_profile(df))
    pruned, kept = prune_constant_columns(df, profile)
    if not kept:
        return profile.withColumn("kept", F.lit(False))
    again = distinct_profile(pruned).select("column_name", (F.col("distinct_count") > 1).alias("kept"))
    return profile.join(again, "column_name", "left").select(
        "column_position", "column_name", "distinct_count", F.coalesce("kept", F.lit(False)).alias("kept"))


def load_training_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The flow table sent through headed CSV files: a typed training table whose ``Label`` is the class id.

    The files are written to ``folder``, which must be new, and read back by header with the table's types.
    """
    df = flows(spark, data_dir)
    folder = folder or scratch_path(spark, "training-csv")
    write_csv(df, folder)
    table = read_typed_csv(spark, folder, df.schema)
    return table.withColumn("Label", label_of(F.col(CATEGORY))).drop(CATEGORY)


def distinct_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per column (HyperLogLog++, about 1% relative error)."""
    prof = distinct_profile(flows(spark, data_dir), approx=True)
    return prof.select("column_position", "column_name", F.col("distinct_count").cast("double").alias("distinct_estimate"))


def feature_histograms_flows(spark: SparkSession, data_dir: str, bins: int = 20, rare: float = 0.01) -> DataFrame:
    """Equal-width histograms of the 25 model features, rare bins marked."""
    df = flows(spark, data_dir)
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                                           for f in FEATURES])))
    values = stacked.where(F.col("v").isNotNull() & ~F.isnan("v"))
    return P.histogram(values, ["feature"], "v", bins, rare)


def publish_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow row as a keyless JSON message of text values, as the producer sends a CSV to the telemetry topic."""
    return published(text_messages(flows(spark, data_dir), TELEMETRY_TOPIC))


# SQL statements of the same results over tables registered under their names, used to cross-check the jobs.
CLASS_BALANCE_FLOWS_SQL = """
SELECT Attack_Category AS attack_category,
       CASE Attack_Category WHEN 'normal' THEN 0 WHEN 'Spoofing' THEN 1 WHEN 'Data Alteration' THEN 2 END AS label,
       count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM device_flows GROUP BY Attack_Category
"""

SPLIT_TRAIN_TEST_SQL = """
SELECT Packet_num,
       CASE WHEN Packet_num IS NOT NULL AND substr(md5('42:' || CAST(Packet_num AS VARCHAR)), 1, 8) < '33333333'
            THEN 'test' ELSE 'train' END AS split
FROM device_flows
"""

ONE_HOT_LABELS_SQL = """
WITH l AS (
  SELECT Packet_num, Attack_Category,
         CASE Attack_Category WHEN 'normal' THEN 0 WHEN 'Spoofing' THEN 1 WHEN 'Data Alteration' THEN 2 END AS label
  FROM device_flows)
SELECT Packet_num, Attack_Category AS attack_category, label,
       CASE WHEN label IS NOT NULL
            THEN [CAST(label = 0 AS DOUBLE), CAST(label = 1 AS DOUBLE), CAST(label = 2 AS DOUBLE)] END AS one_hot
FROM l
"""

# Twenty bins per feature; the maximum falls in the last bin, a constant feature has one bin.
FEATURE_HISTOGRAMS_FLOWS_SQL = """
WITH v AS ({stacked}),
b AS (SELECT feature, min(v) AS lo, max(v) AS hi, count(*) AS total, (max(v) - min(v)) / 20.0 AS w
      FROM v GROUP BY feature),
g AS (SELECT b.*, bin FROM b, range(0, CASE WHEN lo = hi THEN 1 ELSE 20 END) AS t(bin)),
c AS (SELECT v.feature, CASE WHEN lo = hi THEN 0 ELSE least(floor((v - lo) / w), 19) END AS bin, count(*) AS n
      FROM v JOIN b USING (feature) GROUP BY ALL)
SELECT g.feature, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN lo = hi THEN lo ELSE lo + g.bin * w END AS lower,
       CASE WHEN lo = hi THEN hi ELSE lo + (g.bin + 1) * w END AS upper,
       coalesce(n, 0) AS rows, coalesce(n, 0) / total AS share, coalesce(n, 0) / total < 0.01 AS rare
FROM g LEFT JOIN c ON g.feature = c.feature AND g.bin = c.bin
""".format(stacked=" UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS v FROM device_flows WHERE {f} IS NOT NULL AND NOT isnan(CAST({f} AS DOUBLE))"
    for f in FEATURES))
