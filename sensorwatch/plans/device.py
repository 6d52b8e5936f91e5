"""Jobs over the device telemetry topic: scoring, confusion counts, rejects, summaries.

Every job takes ``(spark, data_dir)`` and reads ``device_messages`` (the topic captured
with Kafka envelope columns) and, where it scores, ``model_params`` (the deployed network).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.functions.numbers import truncate_to_long
from sensorwatch.operators.network import DenseNetwork, load_network_table, score_rows
from sensorwatch.operators.telemetry import device_of, parse_field_values, parse_telemetry
from sensorwatch.schemas import FEATURES, IOMT_FLOAT_FIELDS, IOMT_INT_FIELDS
from sensorwatch.session import ensure_utc
from sensorwatch.sources.tables import read_table
from sensorwatch.sources.topics import distinct_records, message_id, widen_small_scan

DEPLOYED_MODEL = "iomt_fixed"


def deployed_network(spark: SparkSession, data_dir: str) -> DenseNetwork:
    return load_network_table(read_table(spark, data_dir, "model_params"))


def device_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return widen_small_scan(read_table(spark, data_dir, "device_messages"))


def telemetry_readings(envelopes: DataFrame) -> DataFrame:
    """Distinct parsed records with validity and reject reason (one row per (topic, partition, offset))."""
    parsed = parse_telemetry(envelopes)
    return distinct_records(parsed)


def valid_readings(envelopes: DataFrame) -> DataFrame:
    """Distinct records that hold all 25 features as finite numbers (float32).

    The validity filter comes after the de-duplication so it cannot be pushed below the
    parse, which would evaluate the JSON parse twice.
    """
    parsed = distinct_records(parse_telemetry(envelopes).drop("reject_reason", "is_object"))
    return parsed.where(F.col("valid")).drop("valid")


def score_readings(readings: DataFrame, net: DenseNetwork) -> DataFrame:
    """Add ``prediction`` and ``p_normal``/``p_spoofing``/``p_alteration`` to valid readings."""
    scored = score_rows(readings, net, feature_cols=list(FEATURES))
    return scored.withColumnsRenamed({"p0": "p_normal", "p1": "p_spoofing", "p2": "p_alteration"})


def to_points(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed IoMT point of each scored reading: integer fields truncated, float fields widened; ``keep`` columns stay."""
    cols = [F.col("partition"), F.col("offset"), F.col("timestamp").alias("event_time"), F.col("device"),
            F.col("prediction"), F.col("p_normal"), F.col("label")]
    for f in ("SrcBytes", "DstBytes"):
        cols.append(truncate_to_long(F.col(f)).alias(f))
    for f in IOMT_FLOAT_FIELDS:
        cols.append(F.col(f).cast("double").alias(f))
    for f in ("SpO2", "Pulse_Rate", "SYS", "DIA", "Heart_rate"):
        cols.append(truncate_to_long(F.col(f)).alias(f))
    return scored.select(*cols, *keep)


def scored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the scoring job: one typed IoMT point per distinct valid reading."""
    ensure_utc(spark)
    net = deployed_network(spark, data_dir)
    return to_points(score_readings(valid_readings(device_envelopes(spark, data_dir)), net))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each true attack category (text as sent), how many valid readings fall in each predicted class."""
    ensure_utc(spark)
    net = deployed_network(spark, data_dir)
    scored = score_readings(valid_readings(device_envelopes(spark, data_dir)), net)
    return (scored.groupBy("attack_category", "prediction").agg(F.count(F.lit(1)).alias("readings")))


def model_flags(spark: SparkSession, data_dir: str, normal_class: int = 0, min_score: float = 0.0) -> DataFrame:
    """Readings the deployed network predicts as an attack, scored by one minus P(normal)."""
    ensure_utc(spark)
    net = deployed_network(spark, data_dir)
    scored = score_readings(valid_readings(device_envelopes(spark, data_dir)), net)
    return flags_from_scored(scored, normal_class, min_score)


def flags_from_scored(scored: DataFrame, normal_class: int = 0, min_score: float = 0.0) -> DataFrame:
    score = F.lit(1.0) - F.col("p_normal")
    return (scored.where((F.col("prediction") != normal_class) & (score >= min_score))
            .select("partition", "offset", "device", F.col("timestamp").alias("ts"), "prediction", score.alias("score")))


def reject_reasons_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be scored, counted by their first reason of rejection."""
    ensure_utc(spark)
    parsed = parse_telemetry(device_envelopes(spark, data_dir))
    rejected = distinct_records(parsed.select("topic", "partition", "offset", "device", "reject_reason"))
    rejected = rejected.where(F.col("reject_reason").isNotNull())
    return (rejected.groupBy(F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("device").alias("devices")))


def device_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and feature: count, mean, sample deviation, min and max of valid readings.

    One wide aggregation (map-side combined, so a hot device costs no more than any
    other) followed by an unpivot of the small per-device result.
    """
    ensure_utc(spark)
    readings = valid_readings(device_envelopes(spark, data_dir)).where(F.col("device").isNotNull())
    aggs = []
    for i, f in enumerate(FEATURES):
        v = F.col(f).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    wide = readings.groupBy("device").agg(*aggs)
    per_feature = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
                                     F.col(f"sd{i}").alias("sd"), F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
                            for i, f in enumerate(FEATURES)])
    return wide.select("device", F.inline(per_feature))


def attach_predictions_by_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions made elsewhere back to their records by the stable id ``topic:partition:offset``.

    The stand-in predictions (offset mod 3) are produced as a separate table with a
    different partitioning and order; the inner join on the record id pairs each
    record with its own prediction whatever the layout of either side.
    """
    ensure_utc(spark)
    env = device_envelopes(spark, data_dir)
    records = distinct_records(device_of(env).select("topic", "partition", "offset", "device"))
    records = records.withColumn("message_id", message_id())
    predictions = (distinct_records(env.select("topic", "partition", "offset"))
                   .select(message_id().alias("message_id"), (F.col("offset") % 3).cast("int").alias("prediction"))
                   .repartition(7, "prediction"))
    return records.join(predictions, "message_id", "inner").select("message_id", "partition", "offset", "device", "prediction")


def field_readings(env: DataFrame, field: str = "Heart_rate") -> DataFrame:
    """Distinct records with a device and a finite value of ``field`` (float32 widened to double)."""
    parsed = parse_field_values(env, [field])
    rows = distinct_records(parsed.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "device",
                                          F.col(field).alias("value")))
    return rows.where(F.col("device").isNotNull() & F.col("value").isNotNull())


def heart_rate_readings(spark: SparkSession, data_dir: str, field: str = "Heart_rate") -> DataFrame:
    return field_readings(device_envelopes(spark, data_dir), field)


# The fixed two-unit network that scores stand-in telemetry built from shared events:
# inputs SrcJitter, pSrcLoss, Heart_rate, SpO2; h1 = relu(SrcJitter + pSrcLoss - 1.25),
# h2 = relu(0.125 Heart_rate - 0.25 SpO2 + 11.625); logits = [0.25, h1, h2].
EVENTS_NETWORK = DenseNetwork(
    layers=[(np.array([[1.0, 1.0, 0.0, 0.0], [0.0, 0.0, 0.125, -0.25]]), np.array([-1.25, 11.625])),
            (np.array([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0]]), np.array([0.25, 0.0, 0.0]))],
    feature_order=["SrcJitter", "pSrcLoss", "Heart_rate", "SpO2"], name="events_fixed")


def events_telemetry(events: DataFrame) -> DataFrame:
    """Stand-in telemetry derived from shared events, with the attack planted in the features."""
    i = F.col("event_id")
    k = F.get_json_object(F.col("props"), "$.k").cast("long")
    err = F.col("event_type") == "error"
    s = F.when(err & (k < 50), 1).otherwise(0)
    a = F.when(err & (k >= 50), 1).otherwise(0)
    category = F.when(s == 1, "Spoofing").when(a == 1, "Data Alteration").otherwise("normal")
    return events.select(
        i.alias("event_id"), category.alias("category"),
        ((i % 13) / 8.0 + s).cast("float").alias("SrcJitter"),
        (s * (i % 5) / 2.0).cast("float").alias("pSrcLoss"),
        (60 + (i * 7) % 41 + i % 3 + 25 * a).cast("float").alias("Heart_rate"),
        (100 - i % 7 - 5 * a).cast("float").alias("SpO2"))


def events_telemetry_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stand-in telemetry from shared events with the fixed two-unit network; count per category and class."""
    ensure_utc(spark)
    tele = events_telemetry(read_table(spark, data_dir, "events"))
    scored = score_rows(tele, EVENTS_NETWORK)
    return scored.groupBy("category", "prediction").agg(F.count(F.lit(1)).alias("readings"))


# SQL statement of the same result over tables registered under their names, used to cross-check the job.
EVENTS_TELEMETRY_CONFUSION_SQL = """
WITH e AS (
  SELECT event_id AS i, CAST(json_extract_string(props, '$.k') AS BIGINT) AS k, event_type FROM events),
f AS (
  SELECT i,
         CASE WHEN event_type = 'error' AND k < 50 THEN 1 ELSE 0 END AS s,
         CASE WHEN event_type = 'error' AND k >= 50 THEN 1 ELSE 0 END AS a
  FROM e),
x AS (
  SELECT CASE WHEN s = 1 THEN 'Spoofing' WHEN a = 1 THEN 'Data Alteration' ELSE 'normal' END AS category,
         CAST((i % 13) / 8e0 + s AS FLOAT) AS SrcJitter, CAST(s * (i % 5) / 2e0 AS FLOAT) AS pSrcLoss,
         CAST(60 + (i * 7) % 41 + i % 3 + 25 * a AS FLOAT) AS Heart_rate, CAST(100 - i % 7 - 5 * a AS FLOAT) AS SpO2
  FROM f),
h AS (
  SELECT category, greatest(CAST(SrcJitter AS DOUBLE) + pSrcLoss - 1.25e0, 0e0) AS h1,
         greatest(0.125e0 * Heart_rate - 0.25e0 * SpO2 + 11.625e0, 0e0) AS h2
  FROM x)
SELECT category,
       CAST(CASE WHEN h1 > 0.25e0 AND h1 >= h2 THEN 1 WHEN h2 > 0.25e0 AND h2 > h1 THEN 2 ELSE 0 END AS INTEGER) AS prediction,
       count(*) AS readings
FROM h GROUP BY ALL
"""


# Distinct telemetry records with their text, and whether it is a JSON object.
TELEMETRY_RECORDS_SQL = """
rec AS (
  SELECT topic, "partition", "offset", "timestamp" AS ts, try(decode(value)) AS t
  FROM device_messages
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1),
chk AS (
  SELECT *, coalesce(try(json_type(t)) = 'OBJECT', false) AS is_object FROM rec),
obj AS (
  SELECT *, try(json_extract_string(j, '$."SrcAddr"')) AS device
  FROM (SELECT *, CASE WHEN is_object THEN t END AS j FROM chk))"""


def numeric_member_sql(text: str, member: str) -> str:
    """SQL for a JSON member read as a finite float32 number widened to double, else NULL."""
    path = "'$.\"' || " + member + " || '\"'"
    raw = "regexp_replace(try(json_extract_string(" + text + ", " + path + r")), '^\s+|\s+$', '', 'g')"
    pattern = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    return (f"CASE WHEN regexp_full_match({raw}, {pattern}) AND isfinite(TRY_CAST({raw} AS FLOAT)) "
            f"THEN CAST(CAST({raw} AS FLOAT) AS DOUBLE) END")


# The 25 features as a SQL list, in model order.
FEATURE_LIST_SQL = "[" + ", ".join(f"'{f}'" for f in FEATURES) + "]"

# Every feature of every distinct record: raw text (NULL when absent or JSON null) and its number.
FEATURE_VALUES_SQL = f"""{TELEMETRY_RECORDS_SQL},
longf AS (
  SELECT "partition", "offset", ts, device, is_object, j, unnest({FEATURE_LIST_SQL}) AS name FROM obj),
vals AS (
  SELECT "partition", "offset", ts, device, is_object, name,
         try(json_extract_string(j, '$."' || name || '"')) AS raw, {numeric_member_sql('j', 'name')} AS x
  FROM longf),
verdict AS (
  SELECT "partition", "offset", any_value(ts) AS ts, any_value(device) AS device, bool_and(is_object) AS is_object,
         bool_or(raw IS NULL) AS any_missing, bool_or(x IS NULL) AS any_bad
  FROM vals GROUP BY "partition", "offset")"""

REJECT_REASONS_SUMMARY_SQL = f"""
WITH {FEATURE_VALUES_SQL}
SELECT reason, count(*) AS records, count(DISTINCT device) AS devices FROM (
  SELECT device, CASE WHEN NOT is_object THEN 'malformed' WHEN any_missing THEN 'missing_feature'
                      WHEN any_bad THEN 'bad_number' END AS reason FROM verdict) r
WHERE reason IS NOT NULL GROUP BY reason
"""

DEVICE_FEATURE_SUMMARY_SQL = f"""
WITH {FEATURE_VALUES_SQL},
ok AS (SELECT "partition", "offset" FROM verdict WHERE is_object AND NOT any_missing AND NOT any_bad AND device IS NOT NULL)
SELECT v.device, v.name AS feature, count(*) AS n, avg(v.x) AS mean, stddev_samp(v.x) AS sd, min(v.x) AS min, max(v.x) AS max
FROM vals v JOIN ok USING ("partition", "offset") GROUP BY v.device, v.name
"""

# Logits of the deployed network for every valid record, evaluated from the weight table.
SCORED_SQL = f"""{FEATURE_VALUES_SQL},
ok AS (SELECT "partition", "offset", ts, device FROM verdict WHERE is_object AND NOT any_missing AND NOT any_bad),
h AS (
  SELECT v."partition", v."offset", w.out_unit AS unit, sum(w.weight * v.x) AS z
  FROM vals v JOIN ok USING ("partition", "offset")
  JOIN model_params w ON w.layer = 1 AND w.input_name = v.name GROUP BY ALL),
h1 AS (
  SELECT h."partition", h."offset", h.unit, greatest(h.z + b.weight, 0) AS a
  FROM h JOIN model_params b ON b.layer = 1 AND b.in_unit = -1 AND b.out_unit = h.unit),
l AS (
  SELECT h1."partition", h1."offset", w.out_unit AS cls, sum(w.weight * h1.a) AS z
  FROM h1 JOIN model_params w ON w.layer = 2 AND w.in_unit = h1.unit GROUP BY ALL),
logits AS (
  SELECT l."partition", l."offset", l.cls, l.z + b.weight AS logit
  FROM l JOIN model_params b ON b.layer = 2 AND b.in_unit = -1 AND b.out_unit = l.cls),
best AS (
  SELECT "partition", "offset", arg_max(cls, struct_pack(l := logit, c := -cls)) AS prediction,
         max(logit) AS m FROM logits GROUP BY ALL),
probs AS (
  SELECT lg."partition", lg."offset", best.prediction,
         sum(CASE WHEN lg.cls = 0 THEN exp(lg.logit - best.m) END) / sum(exp(lg.logit - best.m)) AS p_normal
  FROM logits lg JOIN best USING ("partition", "offset") GROUP BY ALL),
scored AS (
  SELECT ok."partition", ok."offset", ok.ts, ok.device, CAST(probs.prediction AS INTEGER) AS prediction, probs.p_normal,
         try(json_extract_string(o.j, '$."Attack Category"')) AS attack_category
  FROM ok JOIN probs USING ("partition", "offset") JOIN obj o USING ("partition", "offset"))"""

CONFUSION_COUNTS_SQL = f"""
WITH {SCORED_SQL}
SELECT attack_category, prediction, count(*) AS readings FROM scored GROUP BY ALL
"""

MODEL_FLAGS_SQL = f"""
WITH {SCORED_SQL}
SELECT "partition", "offset", device, ts, prediction, 1 - p_normal AS score FROM scored WHERE prediction <> 0
"""
