"""Plant historian CSV exports.

Exports differ by file in column order, header padding and extra columns, so a
single positional CSV read would silently swap columns.  Each data line is
matched to the header of its own file by name instead.  Exports arrive either as
files in a folder (``read_csv_lines``) or already as a line table
``(file_name, line_no, line)``.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.functions.numbers import lenient_double, strip_space


# Every cell is quoted and keeps its white space; a quote within a cell is doubled.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": "",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, folder: str) -> None:
    """Headed CSV files in a new folder; NULL and empty text become empty cells."""
    df.write.options(**CSV_FORMAT, quoteAll="true").csv(folder)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed CSV files as a table of ``schema``, whose names must be the header's; empty cells are NULL.

    Quoted cells may hold line breaks, so a file is read by one task: keep exports in files of moderate size.
    """
    return spark.read.options(**CSV_FORMAT, multiLine="true", enforceSchema="false", mode="FAILFAST").schema(schema).csv(path)


def read_csv_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every CSV file directly inside ``folder`` (not recursive), each read by its own header.

    Files are grouped by their stripped header line; each group is one CSV scan with all
    values as text, columns renamed to the stripped names, and the groups are combined by
    name.  Columns a file lacks are NULL.  Only file paths and header lines reach the driver.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "false").load(folder).select("path"))
    paths = [unquote(r["path"]) for r in files.collect()]
    if not paths:
        raise FileNotFoundError(f"no {pattern} files in {folder}")
    # only the split at a file's start holds its header
    firsts = (spark.read.text(paths).select("value", "_metadata.file_path", "_metadata.file_block_start")
              .where("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("_header")))
    groups: dict[tuple[str, ...], list[str]] = {}
    for r in firsts.collect():
        names = [n.strip() for n in next(csv.reader([r["_header"].rstrip("\r")]))]
        unique = tuple(n if names.index(n) == i else f"{n}#{i + 1}" for i, n in enumerate(names))
        groups.setdefault(unique, []).append(unquote(r["file_path"]))
    frames = []
    for names, group in groups.items():
        df = spark.read.options(**{k: v for k, v in CSV_FORMAT.items() if k != "lineSep"}).csv(group)
        frames.append(df.select("*", "_metadata.file_name").toDF(*names, "file_name"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _drop_cr(c):
    return F.regexp_replace(c, "\r$", "")


def headers(lines: DataFrame) -> DataFrame:
    """Column names of each file (line 1), stripped of padding: ``(file_name, names)``.

    A name that comes again in a header gets its position: ``name#5``.
    """
    head = lines.where(F.col("line_no") == 1)
    cells = F.regexp_extract_all(_drop_cr(F.col("line")), F.lit(r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    bare = lambda n: F.when(n.startswith('"'), F.replace(F.substr(n, F.lit(2), F.length(n) - 2), F.lit('""'), F.lit('"'))).otherwise(n)
    names = F.transform(cells, lambda n: strip_space(bare(n)))
    unique = F.transform("names", lambda n, i: F.when(F.array_position("names", n) == i + 1, n).otherwise(F.concat(n, F.lit("#"), i + 1)))
    return head.select("file_name", names.alias("names")).select("file_name", unique.alias("names"))


def cells_by_name(lines: DataFrame) -> DataFrame:
    """Data lines (line 2 on) with a map from stripped column name to raw cell text.

    Cells are split by a CSV parser (quoted cells may hold commas); empty cells are NULL.
    """
    width = headers(lines).agg(F.max(F.size("names"))).first()[0] or 1
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    data = lines.where(F.col("line_no") > 1)
    parsed = data.select("file_name", "line_no", "line",
                         F.from_csv(_drop_cr(F.col("line")), schema.simpleString(), {"mode": "PERMISSIVE", "escape": '"'}).alias("_c"))
    joined = parsed.join(headers(lines), "file_name", "inner")
    cells = F.array(*[F.col("_c")[f"c{i}"] for i in range(width)])
    n = F.size("names")
    mapping = F.map_from_arrays(F.col("names"), F.slice(cells, 1, n))
    return joined.select("file_name", "line_no", "line", mapping.alias("cells"))


PLANT_TIME_FORMAT = "d/M/yyyy h:mm:ss a"


def parse_plant_time(c: Column) -> Column:
    """Day-first 12-hour text (``21/3/2026 1:05:07 PM``, padding and lower-case am/pm allowed) to a timestamp.

    Impossible dates, hours 13-23 with AM/PM and other text give NULL.
    """
    return F.try_to_timestamp(F.upper(strip_space(c)), F.lit(PLANT_TIME_FORMAT))


def plant_cells(lines: DataFrame) -> DataFrame:
    """Export lines with a valid time as ``Timestamp, MV101, LIT101, Normal/Attack``; all but the time are the cells' text."""
    m = F.col("cells")
    return cells_by_name(lines).select(
        parse_plant_time(m["Timestamp"]).alias("Timestamp"), *(m[c].alias(c) for c in ("MV101", "LIT101", "Normal/Attack"))
    ).where("Timestamp is not null")


DAY_COLUMNS = T.StructType([T.StructField(c, T.StringType()) for c in ("Timestamp", "MV101", "LIT101", "Normal/Attack")])


def write_days(rows: DataFrame, folder: str) -> None:
    """Headed CSV files, one folder a calendar day: ``day=2026-03-18``.  Timestamp reads ``yyyy-MM-dd HH:mm:ss``."""
    (rows.withColumn("day", F.to_date("Timestamp")).withColumn("Timestamp", F.date_format("Timestamp", "yyyy-MM-dd HH:mm:ss"))
     .select(*DAY_COLUMNS.names, "day").hint("rebalance", "day")
     .write.partitionBy("day").options(**CSV_FORMAT, quoteAll="true").csv(folder))


def read_days(spark: SparkSession, folder: str) -> DataFrame:
    """All days of ``write_days``, as text; empty cells are NULL."""
    days = T.StructType([*DAY_COLUMNS, T.StructField("day", T.DateType())])
    if not any(spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(folder).select("path").take(1)):
        return spark.createDataFrame([], DAY_COLUMNS)
    return spark.read.options(**CSV_FORMAT, multiLine="true").schema(days).csv(folder).drop("day")


def plant_readings(lines: DataFrame) -> DataFrame:
    """Parse export lines into ``file_name, line_no, Timestamp, MV101, LIT101, Normal/Attack``.

    Rows keep their raw label text; numbers that do not read as finite decimals are NULL.
    """
    cells = cells_by_name(lines)
    m = F.col("cells")
    return cells.select(
        "file_name", "line_no",
        parse_plant_time(m["Timestamp"]).alias("Timestamp"),
        lenient_double(m["MV101"]).alias("MV101"),
        lenient_double(m["LIT101"]).alias("LIT101"),
        m["Normal/Attack"].alias("Normal/Attack"),
    )
