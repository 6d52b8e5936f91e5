"""Fixed vocabularies shared by the jobs: feature order, label map, point layouts."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 telemetry features in the order the attack classifiers consume them.
FEATURES: tuple[str, ...] = (
    "SrcBytes", "DstBytes", "SrcLoad", "DstLoad", "Temp", "SpO2", "Pulse_Rate", "SYS", "DIA",
    "Heart_rate", "Dur", "TotBytes", "TotPkts", "Rate", "pLoss", "pSrcLoss", "pDstLoss",
    "SrcJitter", "DstJitter", "sMaxPktSz", "dMaxPktSz", "sMinPktSz", "dMinPktSz", "SrcGap", "DstGap",
)

# Attack category text to class id; matching is exact (case- and space-sensitive).
LABEL_MAP: dict[str, int] = {"normal": 0, "Spoofing": 1, "Data Alteration": 2}
CLASS_NAMES: tuple[str, ...] = ("normal", "Spoofing", "Data Alteration")

# Fields of an IoMT point: integer fields are truncated toward zero, float fields keep float32 precision.
IOMT_MEASUREMENT = "IoMT"
IOMT_INT_FIELDS: tuple[str, ...] = ("SrcBytes", "DstBytes", "SpO2", "Pulse_Rate", "SYS", "DIA", "Heart_rate")
IOMT_FLOAT_FIELDS: tuple[str, ...] = ("SrcLoad", "DstLoad", "Temp")

# Plant readings: the measurement name and its fields.
PLANT_MEASUREMENT = "industry_logs"
PLANT_NUMERIC_FIELDS: tuple[str, ...] = ("MV101", "LIT101")
PLANT_LABEL_FIELD = "Normal/Attack"
PLANT_LABEL_POINT_FIELD = "Normal_Attack"

# Topics the jobs read and write by default.
TELEMETRY_TOPIC = "iomt-data"
PLANT_TOPIC = "industry_logs"
MEDIA_TOPICS: tuple[str, ...] = ("images", "logs", "audio")
LOG_TOPICS: tuple[str, ...] = ("logs", "test_logs")

# The message envelope, as Spark's Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One row of the anomaly log, the common shape of every detector's hits.
ANOMALY_LOG_COLUMNS: tuple[str, ...] = (
    "ts", "series_key", "partition", "offset", "detector", "value", "score", "severity",
)
