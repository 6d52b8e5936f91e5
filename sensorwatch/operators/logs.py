"""Log messages: raw topic records to structured, searchable documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.times import utc
from sensorwatch.functions.numbers import strip_space
from sensorwatch.functions.text import decode_utf8, words
from sensorwatch.operators.telemetry import with_json_object
from sensorwatch.sources.topics import message_id

# Levels recognised as the first word of a message.
LEVELS = ("INFO", "WARN", "ERROR", "DEBUG")
# A plain-text log line: ISO UTC time, host, then the message (which may span lines).
TEXT_LINE = r"(?s)^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z) (\S+) (.*)$"

LOG_FIELDS = ("type", "message", "host")


def format_logs(records: DataFrame) -> DataFrame:
    """Structure log records: ``log_id, topic, ts, format, type, host, level, message``.

    JSON objects with a text ``message`` member are ``json``; ``<time> <host> <text>`` lines are
    ``text`` if the time exists; anything else is ``raw`` with the whole text as message.  Row-local, no shuffle.
    """
    text = decode_utf8(F.col("value"))
    key_text = decode_utf8(F.col("key"))
    base = with_json_object(records.select("topic", "partition", "offset", "timestamp", text.alias("_text"), key_text.alias("_key")),
                            LOG_FIELDS, "_text")
    # the schema reads numbers as text too, so the kind of the member is asked of the document itself
    message = F.try_variant_get(F.try_parse_json(F.col("_text")), "$.message", "variant")
    is_json = (F.col("is_object") & F.col("_j.message").isNotNull()
               & F.coalesce(F.schema_of_variant(message) == "STRING", F.lit(False)))
    m = F.regexp_extract("_text", TEXT_LINE, 1)
    text_ts = F.try_to_timestamp(m, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    is_text = ~is_json & text_ts.isNotNull()
    fmt = F.when(is_json, "json").when(is_text, "text").otherwise("raw")
    ts = F.when(is_text, text_ts).otherwise(F.col("timestamp"))
    typ = F.when(is_json, F.col("_j.type"))
    host = (F.when(is_json, F.coalesce(F.col("_j.host"), F.col("_key")))
            .when(is_text, F.regexp_extract("_text", TEXT_LINE, 2)).otherwise(F.col("_key")))
    msg = (F.when(is_json, F.col("_j.message")).when(is_text, F.regexp_extract("_text", TEXT_LINE, 3))
           .otherwise(F.col("_text")))
    out = base.select(message_id().alias("log_id"), "topic", ts.alias("ts"), fmt.alias("format"), typ.alias("type"),
                      host.alias("host"), msg.alias("message"))
    first = F.upper(F.regexp_extract(strip_space(F.col("message")), r"^(\S+)", 1))
    level = F.when(first.isin(*LEVELS), first)
    return out.withColumn("level", level).select("log_id", "topic", "ts", "format", "type", "host", "level", "message")


def search(docs: DataFrame, terms: Sequence[str], start, end, k: int) -> DataFrame:
    """Newest ``k`` documents in ``[start, end)`` whose words include every term (case-insensitive).

    A global top-k: each partition keeps its own best ``k`` and only those are merged.
    """
    wanted = [t.lower() for t in terms]
    w = words(F.col("message"))
    cond = (F.col("ts") >= utc(start)) & (F.col("ts") < utc(end))
    for t in wanted:
        cond = cond & F.array_contains(w, F.lit(t))
    top = docs.where(cond).orderBy(F.col("ts").desc(), F.col("log_id").desc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("ts").desc(), F.col("log_id").desc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "log_id", "ts", "host", "message")


def is_error_log(level: Column, typ: Column) -> Column:
    return F.coalesce(level == "ERROR", F.lit(False)) | F.coalesce(typ == "error", F.lit(False))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write documents as JSON lines, one folder per day."""
    (docs.withColumn("day", F.to_date("ts")).hint("rebalance", "day").write.mode("append").partitionBy("day")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))
