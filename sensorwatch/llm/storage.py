"""Tables that a job writes once to the shared checkpoint folder, and small bitmaps of a fixed size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.session import scratch_path

CELL_BITS = 24  # 2^24 cells: two megabytes, whatever the size of the corpus
_BITMAP_BITS = 8 * 4096  # bits in one value of bitmap_construct_agg


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir`` and read from there.

    For data that several later steps read: it is computed once, later readers prune its columns,
    and a lost executor costs a re-read.  The folder lives as long as the checkpoint folder.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cell_bitmap(cells: DataFrame) -> np.ndarray:
    """One bit for each of the 2^24 cells, set where the single column of ``cells`` names it."""
    cell = F.col(cells.columns[0]).cast("long")
    parts = (cells.groupBy(F.floor(cell / _BITMAP_BITS).alias("part"))
             .agg(F.bitmap_construct_agg((cell % _BITMAP_BITS)).alias("bits")).collect())
    bits = np.zeros((1 << CELL_BITS) // 8, np.uint8)
    for row in parts:
        bits[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def has_cell(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each cell's bit is set."""
    return (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


def id_cell(column: Column) -> Column:
    """The cell of a row id; rows without an id share one."""
    return F.pmod(F.coalesce(column.cast("long"), F.lit(0)), F.lit(1 << CELL_BITS))
