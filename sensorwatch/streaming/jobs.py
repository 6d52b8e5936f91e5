"""Streaming jobs over topic captures, each run from the earliest offset with a checkpoint.

Stateless jobs (scoring, plant ingest, log formatting, mirroring) de-duplicate repeated
deliveries with keyed streaming state and write each micro-batch idempotently.  Series
detectors (moving averages, rolling deviation, DDM drift) keep each device's recent rows and
running state in checkpointed ``applyInPandasWithState`` state (``keyed``); windowed counts and
thresholds add up what each micro-batch brought (``windows``); the anomaly log appends per-record hits
and follows the keyed rolling detector.  Each job function takes ``(spark, data_dir)``, runs the stream until the capture is consumed and
returns the output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.operators.clustering import fit_outlier_model, load_outlier_model, save_outlier_model
from sensorwatch.operators.logs import format_logs as structure_logs
from sensorwatch.operators.network import DenseNetwork
from sensorwatch.operators.splits import features_complete
from sensorwatch.operators.plant import parse_plant_messages, text_messages
from sensorwatch.operators.telemetry import CATEGORY_FIELD, device_of, parse_telemetry
from sensorwatch.plans import detectors as D
from sensorwatch.plans import device as V
from sensorwatch.plans import fusion as U
from sensorwatch.plans.device import field_readings
from sensorwatch.plans.logs import mirror_records
from sensorwatch.schemas import ANOMALY_LOG_COLUMNS, ENVELOPE_SCHEMA, FEATURES, LOG_TOPICS, PLANT_TOPIC, TELEMETRY_TOPIC
from sensorwatch.session import ensure_utc, materialize, scratch_path
from sensorwatch.sources.csv_exports import plant_cells, read_days, write_days
from sensorwatch.sources.publishing import publish_to_capture
from sensorwatch.sources.tables import read_table, table_path
from sensorwatch.sources.topics import stream_envelopes
from sensorwatch.streaming import windows as W
from sensorwatch.streaming.delivery import Connection, FolderStore, Retry, deliver_batch, point_lines, undelivered
from sensorwatch.streaming.keyed import (KIND, KeyedSeriesStream, ddm_kernel, ema_kernel, rolling_kernel, run_keyed,
                                         sma_kernel)
from sensorwatch.streaming.repeats import first_deliveries
from sensorwatch.streaming.runner import (BATCH, print_records, read_output, run_until_done, start_batches, stream_output,
                                          use_rocksdb_state, write_batch)


# Timestamps in JSON documents keep microseconds.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _prepare(spark: SparkSession) -> None:
    ensure_utc(spark)
    use_rocksdb_state(spark)


def device_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_envelopes(spark, table_path(data_dir, "device_messages"), max_files_per_trigger)


def with_device(env: DataFrame) -> DataFrame:
    """Envelope rows plus the device address (NULL when the value is not an object or lacks it)."""
    return device_of(env)


def score_device_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the telemetry topic as a stream: one typed IoMT point per valid record, quarantine for the rest.

    Points land in ``<output>/points`` partitioned by event date; rejected records with their raw
    value and reason in ``<output>/quarantine``.  Repeated deliveries are dropped with keyed state
    kept in the checkpoint; every micro-batch write is replaced, never duplicated, on retry.
    """
    _prepare(spark)
    env = device_stream(spark, data_dir, max_files_per_trigger)
    points = score_topic(env, V.deployed_network(spark, data_dir), output or scratch_path(spark, "score-device-stream"))
    return points.select("partition", "offset", "event_time", "device", "prediction", "p_normal", "label", "SrcBytes", "DstBytes",
                         "SrcLoad", "DstLoad", "Temp", "SpO2", "Pulse_Rate", "SYS", "DIA", "Heart_rate")


def score_topic(env: DataFrame, net: DenseNetwork, root: str, members: tuple[str, ...] = ()) -> DataFrame:
    """Score the streamed telemetry records ``env`` into the tables ``points`` and ``quarantine`` under ``root``; returns the points.

    The points also hold ``members`` of the messages, as text.
    """
    parsed = parse_telemetry(first_deliveries(env).withColumn("raw_value", F.col("value")), extra_fields=members,
                             keep=("topic", "partition", "offset", "timestamp", "raw_value"))

    def points_of(rows: DataFrame) -> DataFrame:
        return V.to_points(V.score_readings(rows.where("valid"), net), members).withColumn("event_date", F.to_date("event_time"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(points_of(batch), f"{root}/points", batch_id, ("event_date",))
            bad = batch.where(~F.col("valid")).select("topic", "partition", "offset", "timestamp", "raw_value",
                                                      "reject_reason")
            write_batch(bad, f"{root}/quarantine", batch_id)
        finally:
            batch.unpersist()

    run_until_done(start_batches(parsed, handle, f"{root}/checkpoint"))
    return read_output(env.sparkSession, f"{root}/points", points_of(parsed).schema)


def replay_flows_end_to_end(spark: SparkSession, data_dir: str, output: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish every row of the flow table to the telemetry topic, score the topic as a stream, and show each stored point's
    prediction beside the row's true class.

    ``<output>/topic`` holds the messages, ``<output>/points`` the points and ``<output>/quarantine`` what can't be scored, with
    its reason.  The messages appear in the topic all at once, so a job that is run again after a stop publishes them only if
    there are none, and goes on scoring where it left off.
    """
    _prepare(spark)
    root = output or scratch_path(spark, "replay-flows")
    if read_output(spark, f"{root}/topic", ENVELOPE_SCHEMA).isEmpty():
        rows = read_table(spark, data_dir, "device_flows").withColumnRenamed("Attack_Category", CATEGORY_FIELD)
        publish_to_capture(text_messages(rows, TELEMETRY_TOPIC), f"{root}/topic")
    env = stream_envelopes(spark, f"{root}/topic", max_files_per_trigger)
    points = score_topic(env, V.deployed_network(spark, data_dir), root, ("Packet_num",))
    return points.select(F.col("Packet_num").try_cast("long").alias("Packet_num"), "label", "prediction", "p_normal")


def deliver_scored_points(spark: SparkSession, data_dir: str, connect: Callable[[], Connection] | None = None, output: str | None = None,
                          retry: Retry = Retry(), max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the telemetry topic as a stream and send every valid reading as one point to the store behind ``connect``.

    What the store doesn't take is reported in ``<output>/undelivered``.  Without ``connect`` the store is a folder of text
    files, ``<output>/store``, and its points are returned; with it, the points sent so far without a report.
    """
    _prepare(spark)
    root = output or scratch_path(spark, "deliver-points")
    store = FolderStore(f"{root}/store")
    net = V.deployed_network(spark, data_dir)
    parsed = parse_telemetry(first_deliveries(device_stream(spark, data_dir, max_files_per_trigger)))
    lines = point_lines(V.to_points(V.score_readings(parsed.where("valid"), net)), "IoMT",
                        ["Prediction=prediction", "SrcBytes", "DstBytes", "SpO2", "Pulse_Rate", "SYS", "DIA", "Heart_rate"], ["SrcLoad", "DstLoad", "Temp"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if connect is None:
            deliver_batch(batch, batch_id, store, f"{root}/undelivered", retry)
            return
        batch = materialize(batch)
        deliver_batch(batch, batch_id, connect, f"{root}/undelivered", retry)
        write_batch(batch, f"{root}/sent", batch_id)

    run_until_done(start_batches(lines, handle, f"{root}/checkpoint"))
    if connect is None:
        return store.points(spark)
    sent = read_output(spark, f"{root}/sent", lines.schema).drop(BATCH)
    return sent.join(undelivered(spark, f"{root}/undelivered"), ["partition", "offset"], "left_anti")


def backfill_plant_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Bring all plant exports into the point store: clean them, write a CSV folder a day, publish that to the plant topic and
    ingest the topic.

    ``<output>/days`` holds the CSV files, ``<output>/plant_messages.parquet`` the topic, ``<output>/ingest`` the points and what
    was rejected.  Rows without a valid time are dropped; repeats stay.
    """
    _prepare(spark)
    root = output or scratch_path(spark, "plant-backfill")
    write_days(plant_cells(read_table(spark, data_dir, "plant_lines")), f"{root}/days")
    publish_to_capture(text_messages(read_days(spark, f"{root}/days"), PLANT_TOPIC), table_path(root, "plant_messages"))
    return ingest_plant_stream(spark, root, f"{root}/ingest").select("reading_time", "MV101", "LIT101", "Normal_Attack")


def ingest_plant_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream plant readings into ``industry_logs`` points with consumer defaults and quarantine.

    Progress is committed by the checkpoint only after a micro-batch's writes succeed, so a stop
    resumes without loss or repeats.
    """
    _prepare(spark)
    root = output or scratch_path(spark, "ingest-plant-stream")
    env = stream_envelopes(spark, table_path(data_dir, "plant_messages"), max_files_per_trigger)
    parsed = parse_plant_messages(first_deliveries(env))

    def points_of(rows: DataFrame) -> DataFrame:
        return rows.where("reject_reason is null").select(
            "partition", "offset", "reading_time", "MV101", "LIT101", "Normal_Attack", F.to_date("reading_time").alias("reading_date"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(points_of(batch), f"{root}/points", batch_id, ("reading_date",))
            bad = batch.where(F.col("reject_reason").isNotNull()).select(
                "topic", "partition", "offset", "timestamp", "raw_value", "reject_reason")
            write_batch(bad, f"{root}/quarantine", batch_id)
        finally:
            batch.unpersist()

    run_until_done(start_batches(parsed, handle, f"{root}/checkpoint"))
    return read_output(spark, f"{root}/points", points_of(parsed).schema).select(
        "partition", "offset", "reading_time", "MV101", "LIT101", "Normal_Attack")


def mirror_media_topics(spark: SparkSession, data_dir: str, output: str | None = None, console: bool = True,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the images, logs and audio topics as one stream and show every record with key and value as text.

    ``console`` prints each record whole, as a line of JSON; the driver gets them compressed, one partition of a micro-batch at a
    time.  Leave it out for topics that nobody can read along.
    """
    _prepare(spark)
    root = output or scratch_path(spark, "mirror-media")
    env = stream_envelopes(spark, table_path(data_dir, "raw_messages"), max_files_per_trigger)
    rows = mirror_records(env)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/records", batch_id)
        if console:
            print_records(read_output(spark, f"{root}/records", rows.schema).where(F.col(BATCH) == batch_id).drop(BATCH))

    run_until_done(start_batches(rows, handle, f"{root}/checkpoint"))
    return read_output(spark, f"{root}/records", rows.schema).drop(BATCH)


def format_logs_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Structure log messages as they arrive and append them as JSON documents, one folder per day."""
    _prepare(spark)
    root = output or scratch_path(spark, "format-logs-stream")
    env = stream_envelopes(spark, table_path(data_dir, "raw_messages"), max_files_per_trigger)
    docs = structure_logs(first_deliveries(env.where(F.col("topic").isin(*LOG_TOPICS))))
    docs = docs.withColumn("day", F.to_date("ts"))
    query = (docs.writeStream.format("json").partitionBy("day").option("path", f"{root}/documents")
             .option("timestampFormat", JSON_TIME_FORMAT)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_until_done(query)
    return (spark.read.schema(docs.schema).option("timestampFormat", JSON_TIME_FORMAT)
            .json(f"{root}/documents").drop("day"))


def heart_rate_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct heart-rate readings of the telemetry topic as a stream."""
    return field_readings(device_stream(spark, data_dir, max_files_per_trigger)).select(*D.READING_COLUMNS)


def sma_stream(spark: SparkSession, data_dir: str, output: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-device moving average of heart rate; each device's recent readings live in checkpointed state."""
    _prepare(spark)
    return run_keyed(spark, heart_rate_stream(spark, data_dir, max_files_per_trigger),
                     output or scratch_path(spark, "sma-stream"), sma_kernel())


def ema_stream(spark: SparkSession, data_dir: str, output: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-device exponential moving average of heart rate, the running value in checkpointed state."""
    _prepare(spark)
    return run_keyed(spark, heart_rate_stream(spark, data_dir, max_files_per_trigger),
                     output or scratch_path(spark, "ema-stream"), ema_kernel())


def rolling_stddev_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed heart-rate readings more than three deviations from the device's previous 20 (kept in state)."""
    _prepare(spark)
    return run_keyed(spark, heart_rate_stream(spark, data_dir, max_files_per_trigger),
                     output or scratch_path(spark, "rolling-stream"), rolling_kernel())


def error_rate_drift_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """DDM warning and drift states of each device's error rate; each record is scored as it arrives and
    the per-device drift state is checkpointed."""
    _prepare(spark)
    net = V.deployed_network(spark, data_dir)
    scored = D.scored_labelled_of(device_stream(spark, data_dir, max_files_per_trigger), net)
    return run_keyed(spark, scored, output or scratch_path(spark, "drift-stream"), ddm_kernel())


def count_anomalies_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed messages per device and hour (hour counts kept in checkpointed state), silent hours as dips."""
    _prepare(spark)
    root = output or scratch_path(spark, "count-stream")
    return W.device_hours(spark, device_stream(spark, data_dir, max_files_per_trigger), root)


def time_threshold_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ten-minute windows of streamed telemetry whose mean temperature leaves 35.0-38.5."""
    _prepare(spark)
    root = output or scratch_path(spark, "threshold-stream")
    return W.time_threshold(spark, device_stream(spark, data_dir, max_files_per_trigger), root)


def rule_alerts_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per device, rule and hour from streamed rule hits; each alert is delivered once to
    ``<output>/delivered`` and the alert table holds the hit counts, all state in checkpoints."""
    _prepare(spark)
    root = output or scratch_path(spark, "alerts-stream")
    rules = D.deployed_rules(spark, data_dir)
    table, _delivered = W.rule_alerts(spark, device_stream(spark, data_dir, max_files_per_trigger), rules, root)
    return table


def anomaly_log_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Detector hits of the telemetry stream appended to ``<output>/anomaly_log``, partitioned by date.

    Rule and model hits depend on one record each: every micro-batch appends them under its
    batch id, so a retry rewrites the same files.  The same micro-batch, parsed once, leaves its
    heart rates in ``<output>/heart_rates``, which the keyed rolling stream follows.  Each version
    of a result that it emits is appended too, marked live when flagged, so a late
    record that changes a flag retracts or adds the hit.  The table is the newest version of
    each rolling result that is live, plus every rule and model hit.
    """
    _prepare(spark)
    root = output or scratch_path(spark, "anomaly-stream")
    log_dir, heart_rates = f"{root}/anomaly_log", f"{root}/heart_rates"
    rules = D.deployed_rules(spark, data_dir)
    net = V.deployed_network(spark, data_dir)
    parsed = parsed_stream(spark, data_dir, max_files_per_trigger)

    def hits_of(rows: DataFrame) -> DataFrame:
        return D.rule_and_model_hits(rows, rules, net).withColumn("date", F.to_date("ts"))

    def append_hits(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.DISK_ONLY)
        try:
            write_batch(hits_of(batch), f"{log_dir}/per_record", batch_id, ("date",))
            write_batch(D.heart_series(batch), heart_rates, batch_id)
        finally:
            batch.unpersist()

    run_until_done(start_batches(parsed, append_hits, f"{root}/checkpoint-hits"))

    def append_rolling(rows: DataFrame, batch_id: int, kind: int) -> None:
        versions = (D.rolling_log_rows(rows, "flagged").withColumnRenamed("flagged", "_live")
                    .withColumns({"date": F.to_date("ts"), KIND: F.lit(kind)}))
        write_batch(versions, f"{log_dir}/rolling_stddev", batch_id, ("date", KIND))

    rolling = KeyedSeriesStream(spark, f"{root}/rolling", rolling_kernel(), publish=append_rolling)
    rolling.run(stream_output(spark, heart_rates, D.heart_series(parsed).schema, max_files_per_trigger))
    return anomaly_log_table(spark, log_dir, hits_of(parsed).schema)


def parsed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return D.parsed_records(device_stream(spark, data_dir, max_files_per_trigger))


def anomaly_log_table(spark: SparkSession, log_dir: str, hit_schema: T.StructType) -> DataFrame:
    """The anomaly log as written by ``anomaly_log_stream``: per-record hits and live rolling hits."""
    cols = list(ANOMALY_LOG_COLUMNS)
    per_record = read_output(spark, f"{log_dir}/per_record", hit_schema).select(*cols)
    versions = read_output(spark, f"{log_dir}/rolling_stddev", T.StructType(hit_schema.fields).add("_live", T.BooleanType()).add(KIND, T.IntegerType()))
    newest = Window.partitionBy("partition", "offset").orderBy(F.col(BATCH).desc(), F.col(KIND).desc())
    rolling = (versions.withColumn("_rn", F.row_number().over(newest))
               .where((F.col("_rn") == 1) & F.col("_live")).select(*cols))
    return per_record.unionByName(rolling)


def multimodal_fusion_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Device, plant and log anomaly signals read as three streams, fused per ten-minute window."""
    _prepare(spark)
    root = output or scratch_path(spark, "fusion-stream")
    net = V.deployed_network(spark, data_dir)
    dev = U.device_signals(stream_envelopes(spark, table_path(data_dir, "device_messages"), max_files_per_trigger), net)
    plant = U.plant_signals(stream_envelopes(spark, table_path(data_dir, "plant_messages"), max_files_per_trigger),
                            dedupe=False)
    logs = U.log_signals(stream_envelopes(spark, table_path(data_dir, "raw_messages"), max_files_per_trigger),
                         dedupe=False)
    return W.fused_windows(spark, dev.unionByName(plant).unionByName(logs), root)


def kmeans_score_stream(spark: SparkSession, data_dir: str, output: str | None = None, k: int = 3,
                        quantile: float = 0.99, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fit K-means and its distance threshold on the flow table, save them, and flag streamed readings
    farther than the threshold from every centre.

    The model (centres, standardisation, threshold) is saved to ``<output>/model`` and loaded back
    before the stream starts; scoring is row-local.  Output: ``partition, offset, device, ts,
    cluster, distance, outlier`` for every distinct valid reading.
    """
    _prepare(spark)
    root = output or scratch_path(spark, "kmeans-score-stream")
    flow_rows = read_table(spark, data_dir, "device_flows").where(features_complete())
    save_outlier_model(spark, fit_outlier_model(flow_rows, list(FEATURES), k, quantile), f"{root}/model")
    model = load_outlier_model(spark, f"{root}/model")
    env = first_deliveries(device_stream(spark, data_dir, max_files_per_trigger))
    readings = parse_telemetry(env).where(F.col("valid"))
    scored = model.score(readings.withColumn("ts", F.col("timestamp")), ["partition", "offset", "device", "ts"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/scores", batch_id)

    run_until_done(start_batches(scored, handle, f"{root}/checkpoint"))
    return read_output(spark, f"{root}/scores", scored.schema).drop(BATCH)
