"""Detector jobs over device telemetry and shared events.

Series order is (ts, partition, offset): late records take their place by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators import detectors as det
from sensorwatch.operators import series
from sensorwatch.operators.drift import distribution_distance
from sensorwatch.operators.incidents import incidents
from sensorwatch.operators.telemetry import device_of, parse_field_values, parse_telemetry
from sensorwatch.operators.network import DenseNetwork
from sensorwatch.plans.device import (MODEL_FLAGS_SQL, TELEMETRY_RECORDS_SQL, deployed_network, device_envelopes, field_readings,
                                      flags_from_scored, numeric_member_sql, score_readings, valid_readings)
from sensorwatch.schemas import ANOMALY_LOG_COLUMNS, FEATURES
from sensorwatch.session import ensure_utc, materialize, scratch_path
from sensorwatch.sources.tables import read_table
from sensorwatch.sources.topics import distinct_records

SERIES_ORDER = ("ts", "partition", "offset")
READING_COLUMNS = ("device", "partition", "offset", "ts", "value")


def sma_of(env: DataFrame, n: int = 20) -> DataFrame:
    readings = field_readings(env).select(*READING_COLUMNS)
    return series.sma(readings, ["device"], SERIES_ORDER, "ts", "value", n=n)


def ema_of(env: DataFrame, alpha: float = 0.25) -> DataFrame:
    readings = field_readings(env).select(*READING_COLUMNS)
    return series.ema(readings, ["device"], SERIES_ORDER, "ts", "value", alpha=alpha)


def rolling_of(env: DataFrame, n: int = 20, z: float = 3.0) -> DataFrame:
    readings = field_readings(env).select(*READING_COLUMNS)
    return series.rolling_deviation(readings, ["device"], SERIES_ORDER, "ts", "value", n=n, z=z)


def sma_heart_rate(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Moving average of each device's last ``n`` heart-rate readings, the current one included."""
    ensure_utc(spark)
    return sma_of(device_envelopes(spark, data_dir), n)


def ema_heart_rate(spark: SparkSession, data_dir: str, alpha: float = 0.25) -> DataFrame:
    """Exponential moving average of each device's heart rate, seeded with its first reading."""
    ensure_utc(spark)
    return ema_of(device_envelopes(spark, data_dir), alpha)


def rolling_stddev_flags(spark: SparkSession, data_dir: str, n: int = 20, z: float = 3.0) -> DataFrame:
    """Flag heart-rate readings more than ``z`` sample deviations from the mean of the previous ``n``."""
    ensure_utc(spark)
    return rolling_of(device_envelopes(spark, data_dir), n, z)


def events_rolling_stddev(spark: SparkSession, data_dir: str, n: int = 20, z: float = 3.0) -> DataFrame:
    """Flag shared events far from the mean of the same user's previous ``n`` events.

    A user's series is ordered by ``(ts, event_id, value)`` ascending with unknown times first, the
    order Spark sorts in; events without a usable value are left out.
    """
    ensure_utc(spark)
    events = read_table(spark, data_dir, "events").select("event_id", "user_id", "ts", "value")
    events = events.where(F.col("value").isNotNull() & ~F.isnan("value"))
    out = series.rolling_deviation(events, ["user_id"], ("ts", "event_id", "value"), "ts", "value", n=n, z=z)
    return out.select("event_id", "user_id", "ts", "value", "mean", "sd", "flagged")


def scored_labelled_of(env: DataFrame, net: DenseNetwork) -> DataFrame:
    scored = score_readings(valid_readings(env), net)
    return (scored.where(F.col("label").isNotNull() & F.col("device").isNotNull())
            .select("device", "partition", "offset", F.col("timestamp").alias("ts"),
                    (F.col("prediction") != F.col("label")).alias("error")))


def drift_of(env: DataFrame, net: DenseNetwork, min_n: int = 30, warn: float = 2.0, drift: float = 3.0) -> DataFrame:
    return det.error_rate_drift(scored_labelled_of(env, net), ["device"], SERIES_ORDER, "error", min_n, warn, drift)


def error_rate_drift(spark: SparkSession, data_dir: str, min_n: int = 30, warn: float = 2.0,
                     drift: float = 3.0) -> DataFrame:
    """DDM drift states of each device's model error rate over labelled, scored telemetry."""
    ensure_utc(spark)
    return drift_of(device_envelopes(spark, data_dir), deployed_network(spark, data_dir), min_n, warn, drift)


def device_events_of(env: DataFrame) -> DataFrame:
    """Distinct records that are JSON objects with a device, whatever their features."""
    rows = device_of(env).select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "device")
    return distinct_records(rows).where(F.col("device").isNotNull())


def count_anomalies_of(env: DataFrame, low: int = 1, high: int = 20) -> DataFrame:
    return det.count_anomalies(device_events_of(env), ["device"], "ts", low, high, "hour")


def count_anomalies_hourly(spark: SparkSession, data_dir: str, low: int = 1, high: int = 20) -> DataFrame:
    """Messages per device and hour, silent hours included, with dips and spikes marked."""
    ensure_utc(spark)
    return count_anomalies_of(device_envelopes(spark, data_dir), low, high)


def time_threshold_of(env: DataFrame, low: float = 35.0, high: float = 38.5) -> DataFrame:
    readings = field_readings(env, field="Temp")
    out = det.time_threshold(readings, ["device"], "ts", "value", "10 minutes", low, high, "avg")
    return out.withColumnRenamed("stat_value", "mean_temp")


def time_threshold_temp(spark: SparkSession, data_dir: str, low: float = 35.0, high: float = 38.5) -> DataFrame:
    """Ten-minute windows in which a device's mean body temperature leaves ``[low, high]``."""
    ensure_utc(spark)
    return time_threshold_of(device_envelopes(spark, data_dir), low, high)


def rule_hits_of(env: DataFrame, rules: list[det.Rule]) -> DataFrame:
    fields = sorted({r.field for r in rules})
    parsed = parse_field_values(env, fields)
    readings = distinct_records(parsed.select("topic", "partition", "offset", "device", "is_object",
                                              F.col("timestamp").alias("ts"), *fields)).where(F.col("is_object"))
    hits = det.rule_hits(readings, rules)
    return hits.select("partition", "offset", "device", "ts", "rule_id", "rule_name", "severity", "value")


def deployed_rules(spark: SparkSession, data_dir: str) -> list[det.Rule]:
    return det.load_rules(read_table(spark, data_dir, "detection_rules"))


def rule_filter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading and enabled threshold rule that fires on it."""
    ensure_utc(spark)
    return rule_hits_of(device_envelopes(spark, data_dir), deployed_rules(spark, data_dir))


def alerts_of(env: DataFrame, rules: list[det.Rule]) -> DataFrame:
    out = det.alerts(rule_hits_of(env, rules), ["device", "rule_id"], "ts", "hour", carry=["severity"])
    return out.select("device", "rule_id", "severity", "period_start", "first_ts", "hits")


def dedup_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per device, rule and hour, however many times the rule fires in that hour."""
    ensure_utc(spark)
    return alerts_of(device_envelopes(spark, data_dir), deployed_rules(spark, data_dir))


def parsed_records(env: DataFrame) -> DataFrame:
    """Distinct telemetry records that are JSON objects, parsed once (works on streams too)."""
    return distinct_records(parse_telemetry(env).drop("reject_reason")).where("is_object").drop("is_object")


def heart_series(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("device").isNotNull() & F.col("Heart_rate").isNotNull())
            .select("device", "partition", "offset", F.col("timestamp").alias("ts"),
                    F.col("Heart_rate").cast("double").alias("value")))


def rolling_log_rows(rolled: DataFrame, *keep: str) -> DataFrame:
    """Rolling-deviation results in the anomaly log's shape, plus the ``keep`` columns (the caller
    keeps the flagged ones)."""
    return rolled.select("ts", F.col("device").alias("series_key"), "partition", "offset",
                         F.lit("rolling_stddev").alias("detector"), "value", "score",
                         F.lit(None).cast("string").alias("severity"), *keep)


def rule_and_model_hits(parsed: DataFrame, rules: list[det.Rule], net: DenseNetwork) -> DataFrame:
    """Per-record detector hits (threshold rules and the deployed network); no state across records."""
    fields = sorted({r.field for r in rules})
    readings = parsed.select("partition", "offset", "device", F.col("timestamp").alias("ts"),
                             *[F.col(f).cast("double").alias(f) for f in fields])
    rule_rows = (det.rule_hits(readings, rules)
                 .select("ts", F.col("device").alias("series_key"), "partition", "offset",
                         F.concat(F.lit("rule:"), F.col("rule_name")).alias("detector"), "value",
                         F.lit(None).cast("double").alias("score"), "severity"))
    model = (flags_from_scored(score_readings(parsed.where(F.col("valid")).drop("valid"), net))
             .select("ts", F.col("device").alias("series_key"), "partition", "offset", F.lit("model").alias("detector"),
                     F.col("prediction").cast("double").alias("value"), "score",
                     F.lit(None).cast("string").alias("severity")))
    return rule_rows.unionByName(model).select(*ANOMALY_LOG_COLUMNS)


def anomaly_log_of(parsed: DataFrame, rules: list[det.Rule], net: DenseNetwork) -> DataFrame:
    """Rolling-deviation, rule and model hits of parsed records, which are read several times."""
    rolled = series.rolling_deviation(heart_series(parsed), ["device"], SERIES_ORDER, "ts", "value")
    rolling = rolling_log_rows(rolled.where(F.col("flagged")))
    return rolling.unionByName(rule_and_model_hits(parsed, rules, net)).select(*ANOMALY_LOG_COLUMNS)


def detector_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    parsed = materialize(parsed_records(device_envelopes(spark, data_dir)))
    return anomaly_log_of(parsed, deployed_rules(spark, data_dir), deployed_network(spark, data_dir))


def anomaly_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Hits of the rolling-deviation, rule and model detectors in one log of common shape.

    The hits are also added to the table ``output``, which is partitioned by date.
    """
    log = materialize(detector_hits(spark, data_dir))
    write_anomaly_log(log, output or scratch_path(spark, "anomaly-log"))
    return log


def scorecard(labelled: DataFrame, log: DataFrame, names: list[str]) -> DataFrame:
    """Per detector in ``names``: labelled readings hit, attacks among them, all attacks, precision and recall.

    ``labelled`` holds partition, offset and label once per reading; a reading counts once per detector.
    """
    is_attack = F.col("label") > 0
    attacks = labelled.where(is_attack).count()
    found = (log.select("detector", "partition", "offset").distinct().join(labelled, ["partition", "offset"])
             .groupBy("detector").agg(F.count("*").alias("hits"), F.count_if(is_attack).alias("true_hits")))
    every = labelled.sparkSession.createDataFrame([(n,) for n in names], "detector string")
    count = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    ratio = lambda total: F.col("true_hits") / F.nullif(total, F.lit(0))
    return (every.join(found, "detector", "left").select("detector", count("hits"), count("true_hits"), F.lit(attacks).cast("long").alias("attacks"))
            .withColumns({"precision": ratio(F.col("hits")), "recall": ratio(F.col("attacks"))}))


def detector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each detector of the anomaly log finds the labelled attacks in the telemetry."""
    ensure_utc(spark)
    parsed = materialize(parsed_records(device_envelopes(spark, data_dir)))
    rules = deployed_rules(spark, data_dir)
    log = anomaly_log_of(parsed, rules, deployed_network(spark, data_dir))
    names = sorted({"rolling_stddev", "model", *(f"rule:{r.rule_name}" for r in rules if r.enabled)})
    return scorecard(parsed.where("valid and label is not null").select("partition", "offset", "label"), log, names)


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and model feature, the distance between the telemetry's values and the training table's."""
    ensure_utc(spark)
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("float").alias("v")) for f in FEATURES]))
    training = read_table(spark, data_dir, "device_flows").select(values).where("v is not null and not isnan(v)")
    live = valid_readings(device_envelopes(spark, data_dir)).select(F.to_date("timestamp").alias("day"), *FEATURES)
    return distribution_distance(training, live.select("day", values))


def daily_report(log: DataFrame) -> DataFrame:
    return (log.groupBy(F.to_date("ts").alias("day"), "detector")
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("series_key").alias("devices"),
                 F.max("score").alias("max_score")))


def daily_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and detector: hits, distinct devices hit and the highest score."""
    return daily_report(detector_hits(spark, data_dir))


def anomaly_incidents(spark: SparkSession, data_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """One row per disturbance of a device: its anomaly log rows that follow each other by at most ``gap_seconds``."""
    return incidents(detector_hits(spark, data_dir), gap_seconds)


def write_anomaly_log(log: DataFrame, path: str) -> None:
    """Append the log to a table partitioned by date."""
    log.withColumn("date", F.to_date("ts")).hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(path)


# SQL statement of the same result over tables registered under their names, used to cross-check the job.
EVENTS_ROLLING_STDDEV_SQL = """
WITH v AS (SELECT event_id, user_id, ts, value FROM events WHERE value IS NOT NULL AND NOT isnan(value)),
w AS (
  SELECT *, count(value) OVER p AS cnt, avg(value) OVER p AS m, stddev_samp(value) OVER p AS s
  FROM v WINDOW p AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST, value ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT event_id, user_id, ts, value,
       CASE WHEN cnt >= 20 THEN m END AS mean, CASE WHEN cnt >= 20 THEN s END AS sd,
       coalesce(cnt >= 20 AND abs(value - m) > 3 * s, false) AS flagged
FROM w
"""


# SQL statements of the same results over tables registered under their names, used to cross-check the jobs.
HEART_RATE_READINGS_SQL = f"""{TELEMETRY_RECORDS_SQL},
readings AS (
  SELECT device, "partition", "offset", ts, {numeric_member_sql('j', "'Heart_rate'")} AS value
  FROM obj WHERE is_object AND device IS NOT NULL)"""

SMA_HEART_RATE_SQL = f"""
WITH {HEART_RATE_READINGS_SQL}
SELECT device, "partition", "offset", ts, value,
       avg(value) OVER (PARTITION BY device ORDER BY ts NULLS FIRST, "partition", "offset" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma
FROM readings WHERE value IS NOT NULL
"""

ROLLING_STDDEV_FLAGS_SQL = f"""
WITH {HEART_RATE_READINGS_SQL},
w AS (
  SELECT *, count(value) OVER p AS cnt, avg(value) OVER p AS m, stddev_samp(value) OVER p AS s
  FROM readings WHERE value IS NOT NULL
  WINDOW p AS (PARTITION BY device ORDER BY ts NULLS FIRST, "partition", "offset" ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT device, "partition", "offset", ts, value,
       CASE WHEN cnt >= 20 THEN m END AS mean, CASE WHEN cnt >= 20 THEN s END AS sd,
       CASE WHEN cnt >= 20 AND s <> 0 THEN abs(value - m) / s END AS score,
       coalesce(cnt >= 20 AND abs(value - m) > 3 * s, false) AS flagged
FROM w
"""

TIME_THRESHOLD_TEMP_SQL = f"""
WITH {TELEMETRY_RECORDS_SQL},
readings AS (
  SELECT device, ts, {numeric_member_sql('j', "'Temp'")} AS value FROM obj WHERE is_object AND device IS NOT NULL),
w AS (
  SELECT device, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start, count(*) AS readings, avg(value) AS mean_temp
  FROM readings WHERE value IS NOT NULL GROUP BY ALL)
SELECT device, window_start, window_start + INTERVAL 10 MINUTES AS window_end, readings, mean_temp
FROM w WHERE mean_temp < 35.0 OR mean_temp > 38.5
"""

COUNT_ANOMALIES_HOURLY_SQL = f"""
WITH {TELEMETRY_RECORDS_SQL},
c AS (
  SELECT device, date_trunc('hour', ts) AS hour_start, count(*) AS events
  FROM obj WHERE device IS NOT NULL GROUP BY ALL),
g AS (
  SELECT device, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM c GROUP BY device)
SELECT g.device, g.hour_start, coalesce(c.events, 0) AS events,
       CASE WHEN coalesce(c.events, 0) < 1 THEN 'dip' WHEN coalesce(c.events, 0) > 20 THEN 'spike' ELSE 'normal' END AS status
FROM g LEFT JOIN c ON g.device = c.device AND g.hour_start = c.hour_start
"""

RULE_HITS_SQL = f"""{TELEMETRY_RECORDS_SQL},
hits AS (
  SELECT "partition", "offset", device, ts, rule_id, rule_name, severity, value FROM (
    SELECT o."partition", o."offset", o.device, o.ts, r.rule_id, r.rule_name, r.severity, r.op, r.threshold,
           {numeric_member_sql('o.j', 'r.field')} AS value
    FROM obj o CROSS JOIN (SELECT * FROM detection_rules WHERE enabled) r
    WHERE o.is_object) x
  WHERE value IS NOT NULL AND CASE op WHEN '<' THEN value < threshold WHEN '>' THEN value > threshold
                                      WHEN '<=' THEN value <= threshold WHEN '>=' THEN value >= threshold END)"""

RULE_FILTER_MESSAGES_SQL = f"""
WITH {RULE_HITS_SQL}
SELECT "partition", "offset", device, ts, rule_id, rule_name, severity, value FROM hits
"""

DEDUP_RULE_ALERTS_SQL = f"""
WITH {RULE_HITS_SQL}
SELECT device, rule_id, severity, date_trunc('hour', ts) AS period_start, min(ts) AS first_ts, count(*) AS hits
FROM hits GROUP BY device, rule_id, severity, date_trunc('hour', ts)
"""

ANOMALY_LOG_SQL = f"""
SELECT ts, device AS series_key, "partition", "offset", 'rolling_stddev' AS detector, value, score, CAST(NULL AS VARCHAR) AS severity
FROM ({ROLLING_STDDEV_FLAGS_SQL}) WHERE flagged
UNION ALL SELECT ts, device, "partition", "offset", 'rule:' || rule_name, value, NULL, severity FROM ({RULE_FILTER_MESSAGES_SQL})
UNION ALL SELECT ts, device, "partition", "offset", 'model', prediction, score, NULL FROM ({MODEL_FLAGS_SQL})
"""

DAILY_ANOMALY_REPORT_SQL = f"""
SELECT CAST(ts AS DATE) AS day, detector, count(*) AS hits, count(DISTINCT series_key) AS devices, max(score) AS max_score
FROM ({ANOMALY_LOG_SQL}) GROUP BY ALL
"""

ANOMALY_INCIDENTS_SQL = f"""
WITH log AS MATERIALIZED ({ANOMALY_LOG_SQL}),
o AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY series_key ORDER BY ts) + INTERVAL 1 HOUR, true) AS opens FROM log),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY series_key ORDER BY ts RANGE UNBOUNDED PRECEDING) AS incident FROM o)
SELECT series_key AS device, min(ts) AS started, max(ts) AS ended, count(*) AS hits,
       count(DISTINCT ("partition", "offset")) AS readings, list_sort(list(DISTINCT detector)) AS detectors,
       CASE max(CASE severity WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 END)
            WHEN 3 THEN 'high' WHEN 2 THEN 'medium' WHEN 1 THEN 'low' END AS severity
FROM n GROUP BY series_key, incident
"""
