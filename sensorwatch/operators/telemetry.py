"""Device telemetry: JSON flow readings on the telemetry topic.

Each message value should be a UTF-8 JSON object with the 25 model features as
JSON numbers or numeric text, plus the device address ``SrcAddr`` and the true
``Attack Category``.  Parsing happens once, with every field read as text, so a
quoted ``"1.5"`` and a bare ``1.5`` are treated alike; numbers are then checked
and converted on the JVM side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.functions.numbers import is_finite, strip_space, DECIMAL_PATTERN
from sensorwatch.schemas import FEATURES, LABEL_MAP

CORRUPT = "_corrupt_record"
DEVICE_FIELD = "SrcAddr"
CATEGORY_FIELD = "Attack Category"

# Reasons a record cannot be scored, in the order they are checked.
REJECT_MALFORMED = "malformed"
REJECT_MISSING = "missing_feature"
REJECT_BAD_NUMBER = "bad_number"


def message_schema(fields: Sequence[str]) -> T.StructType:
    """All-text schema for the named JSON members, plus a column catching malformed text."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields] + [T.StructField(CORRUPT, T.StringType())])


def with_json_object(df: DataFrame, fields: Sequence[str], value: str = "value") -> DataFrame:
    """Add ``_j`` (the binary ``value`` parsed as a JSON object, all members as text) and ``is_object``.

    A value is an object only when it is valid UTF-8 and parses as a JSON object (truncated text,
    arrays, scalars and invalid bytes are not).  The parse is added as its own column so every
    later expression reads the parsed struct instead of repeating the parse.
    """
    text = F.col(value).cast("string")
    parsed = df.withColumn("_j", F.from_json(text, message_schema(fields),
                                             {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}))
    # the parser stops at the end of the object; only where more follows a brace is the
    # text parsed as the one member of a list and of an object, which nothing can follow
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"m":'), text, F.lit("}")))
    alone = listed.isNotNull() & member.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    whole = ~text.rlike(r"(?s)\}\s*\S") | alone
    ok = F.is_valid_utf8(text) & F.col("_j").isNotNull() & F.col(f"_j.{CORRUPT}").isNull() & whole
    return parsed.withColumn("is_object", F.coalesce(ok, F.lit(False)))


def device_of(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``device``: the ``SrcAddr`` member when the value is a JSON object holding it, else NULL."""
    parsed = with_json_object(df, [DEVICE_FIELD], value)
    return parsed.withColumn("device", F.when(F.col("is_object"), F.col(f"_j.{DEVICE_FIELD}"))).drop("_j", "is_object")


def label_of(category: Column, label_map: dict[str, int] = LABEL_MAP) -> Column:
    """Fixed class id of an attack category; unknown spellings and NULL give NULL."""
    pairs = []
    for name, idx in label_map.items():
        pairs += [F.lit(name), F.lit(idx)]
    return F.try_element_at(F.create_map(*pairs), category)


def parse_telemetry(envelopes: DataFrame, features: Sequence[str] = FEATURES,
                    extra_fields: Sequence[str] = (), keep: Sequence[str] = ("topic", "partition", "offset", "timestamp")
                    ) -> DataFrame:
    """Parse telemetry messages into typed columns and a validity verdict.

    Output columns: ``keep`` envelope columns, ``device``, ``attack_category``, ``label``,
    each feature as float32 (NULL when absent or not a finite number), ``extra_fields``
    as raw text, ``is_object``, ``valid`` and ``reject_reason`` (NULL for valid rows).
    """
    fields = list(dict.fromkeys([DEVICE_FIELD, CATEGORY_FIELD, *features, *extra_fields]))
    base = with_json_object(envelopes, fields).select(*[F.col(c) for c in keep], "_j", "is_object")
    # one short loop over all features; most texts are bare numbers, where no space has to be sought
    texts = F.transform(F.array(*[F.col("_j")[f] for f in features]),
                        lambda t: F.when(t.rlike(r"\A[-+.0-9eE]*\z"), t).otherwise(strip_space(t)))
    numbers = F.transform(texts, lambda t: F.when(t.rlike(DECIMAL_PATTERN), t).try_cast("float"))
    base = base.withColumn("_numbers", F.transform(numbers, lambda v: F.when(is_finite(v), v)))

    cols = [F.col(c) for c in keep]
    cols += [F.col("_j")[DEVICE_FIELD].alias("device"), F.col("_j")[CATEGORY_FIELD].alias("attack_category")]
    cols += [F.col("is_object")]
    for i, f in enumerate(features):
        cols += [F.col("_j")[f].isNull().alias(f"_missing_{f}"), F.col("_numbers")[i].alias(f)]
    for f in extra_fields:
        cols.append(F.col("_j")[f].alias(f))
    typed = base.select(*cols)

    any_missing = F.greatest(*[F.col(f"_missing_{f}") for f in features]) if len(features) > 1 else F.col(f"_missing_{features[0]}")
    any_bad = F.greatest(*[F.col(f).isNull() for f in features]) if len(features) > 1 else F.col(features[0]).isNull()
    reason = (F.when(~F.col("is_object"), F.lit(REJECT_MALFORMED))
              .when(any_missing, F.lit(REJECT_MISSING))
              .when(any_bad, F.lit(REJECT_BAD_NUMBER)))
    out = (typed.withColumn("reject_reason", reason)
           .withColumn("valid", F.col("reject_reason").isNull())
           .withColumn("label", label_of(F.col("attack_category")))
           .withColumn("device", F.when(F.col("is_object"), F.col("device")))
           .withColumn("attack_category", F.when(F.col("is_object"), F.col("attack_category"))))
    return out.drop(*[f"_missing_{f}" for f in features])


def parse_field_values(envelopes: DataFrame, fields: Sequence[str],
                       keep: Sequence[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Parse only the named numeric members (as float32 widened to double) plus the device.

    Used by detectors that read one or two fields: the JSON is parsed once with a
    narrow schema, so the other members are skipped.
    """
    parsed = with_json_object(envelopes, [DEVICE_FIELD, *fields]).select(*[F.col(c) for c in keep], "_j", "is_object")
    cols = [F.col(c) for c in keep] + [F.col("is_object"), F.when(F.col("is_object"), F.col(f"_j.{DEVICE_FIELD}")).alias("device")]
    for f in fields:
        t = strip_space(F.col("_j")[f])
        fv = t.try_cast("float")
        cols.append(F.when(F.col("is_object") & t.rlike(DECIMAL_PATTERN) & is_finite(fv), fv.cast("double")).alias(f))
    return parsed.select(*cols)
