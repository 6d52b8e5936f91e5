"""Plant jobs: CSV export extraction, daily summaries, publishing and the plant topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.functions.numbers import strip_space
from sensorwatch.operators import detectors as det
from sensorwatch.operators import series
from sensorwatch.operators.plant import accepted, filter_day, parse_plant_messages, plant_json_messages
from sensorwatch.schemas import PLANT_LABEL_FIELD, PLANT_TOPIC
from sensorwatch.session import ensure_utc
from sensorwatch.sources.csv_exports import plant_readings
from sensorwatch.sources.publishing import published
from sensorwatch.sources.tables import read_table
from sensorwatch.sources.topics import distinct_records, widen_small_scan

DEFAULT_PLANT_DAY = dt.date(2026, 3, 18)


def valid_plant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of every export with a valid Timestamp; repeats across files stay."""
    lines = read_table(spark, data_dir, "plant_lines")
    return plant_readings(lines).where(F.col("Timestamp").isNotNull())


def extract_plant_day(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_PLANT_DAY) -> DataFrame:
    """One clean calendar day of the exports: Timestamp, MV101, LIT101, Normal/Attack, with source file and line."""
    ensure_utc(spark)
    return filter_day(valid_plant_rows(spark, data_dir), "Timestamp", day)


def plant_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the exports: readings, tank-level statistics and share labelled attack."""
    ensure_utc(spark)
    rows = valid_plant_rows(spark, data_dir)
    is_attack = F.coalesce(strip_space(F.col(PLANT_LABEL_FIELD)) == "Attack", F.lit(False))
    return (rows.groupBy(F.to_date("Timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count("LIT101").alias("level_n"),
                 F.avg("LIT101").alias("level_mean"), F.min("LIT101").alias("level_min"),
                 F.max("LIT101").alias("level_max"), F.avg(is_attack.cast("double")).alias("attack_share")))


def publish_plant_day(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_PLANT_DAY) -> DataFrame:
    """The extracted day as keyless JSON messages for the plant topic (values as text)."""
    return published(plant_json_messages(extract_plant_day(spark, data_dir, day), PLANT_TOPIC))


def count_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows (header excluded, empty lines included) and header width of every export."""
    lines = read_table(spark, data_dir, "plant_lines")
    header_width = F.size(F.split(F.regexp_replace("line", "\r$", ""), ","))
    return (lines.groupBy("file_name")
            .agg(F.count(F.when(F.col("line_no") != 1, F.lit(1))).alias("data_rows"),
                 F.max(F.when(F.col("line_no") == 1, header_width)).cast("int").alias("header_columns")))


def plant_stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted distinct records of the plant topic (batch form of the ingest stream)."""
    ensure_utc(spark)
    parsed = parse_plant_messages(widen_small_scan(read_table(spark, data_dir, "plant_messages")))
    return distinct_records(parsed.drop("raw_value")).where(F.col("reject_reason").isNull()).drop("reject_reason")


def ingest_plant_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_stream_readings(spark, data_dir).select("partition", "offset", "reading_time", "MV101", "LIT101",
                                                          "Normal_Attack")


def level_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    r = plant_stream_readings(spark, data_dir)
    return r.where(F.col("lit101_present") & F.col("reading_time").isNotNull())


def plant_level_rolling_stddev(spark: SparkSession, data_dir: str, n: int = 20, z: float = 3.0) -> DataFrame:
    """Tank-level readings far from the mean of the previous ``n`` plant readings."""
    readings = level_readings(spark, data_dir).withColumn("_plant", F.lit("plant"))
    out = series.rolling_deviation(readings.select("_plant", "partition", "offset", "reading_time", "LIT101"),
                                   ["_plant"], ("reading_time", "partition", "offset"), "reading_time", "LIT101", n=n, z=z)
    return out.select("partition", "offset", "reading_time", "LIT101", "mean", "sd", "flagged")


def plant_level_threshold(spark: SparkSession, data_dir: str, low: float = 450.0, high: float = 850.0) -> DataFrame:
    """Ten-minute windows whose lowest tank level is below ``low`` or highest above ``high``."""
    readings = level_readings(spark, data_dir)
    w = (readings.groupBy(F.window("reading_time", "10 minutes").alias("_w"))
         .agg(F.count(F.lit(1)).alias("readings"), F.min("LIT101").alias("min_level"),
              F.max("LIT101").alias("max_level"),
              F.count(F.when(F.col("Normal_Attack") == "Attack", F.lit(1))).alias("attack_rows")))
    return w.where((F.col("min_level") < low) | (F.col("max_level") > high)).select(
        F.col("_w.start").alias("window_start"), "readings", "min_level", "max_level", "attack_rows")


# SQL statement of the same result over tables registered under their names, used to cross-check the job.
COUNT_FILE_ROWS_SQL = """
SELECT file_name, count(*) FILTER (WHERE line_no <> 1) AS data_rows,
       CAST(max(CASE WHEN line_no = 1 THEN len(string_split(regexp_replace(line, '\r$', ''), ',')) END) AS INTEGER)
         AS header_columns
FROM plant_lines GROUP BY file_name
"""
