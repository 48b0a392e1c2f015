"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest lookup, in rows, that is shipped whole to every task. Lookups are code to
# name tables (a few thousand rows); beyond this the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 200_000
# ... and at most this many bytes (text counted by its length).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their stores, checkpoints and streaming progress below it so that every
    executor sees them and they outlive a lost executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder, for one run of one job."""
    return os.path.join(shared_dir(spark), "tardyjet", f"{purpose}-{uuid.uuid4().hex[:12]}")


def _row_bytes(df: DataFrame):
    """Rough in-memory size of a row: text, binary and nested values by their length, other values 8 bytes."""
    total = F.lit(0).cast("long")
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            total = total + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)).cast("long") + F.lit(8)
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            total = total + F.coalesce(F.octet_length(F.to_json(F.struct(field.name))), F.lit(0)).cast("long")
        else:
            total = total + F.lit(8)
    return total


# Measured sizes by DataFrame, for as long as it is in use: a query that joins a lookup in several roles
# measures it once, and the next query that reads the lookup measures it afresh.
_SIZES: weakref.WeakKeyDictionary[DataFrame, dict[int, tuple[int, int]]] = weakref.WeakKeyDictionary()


def _size(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """Rows and bytes of ``df``, counted over at most ``max_rows + 1`` rows."""
    known = _SIZES.setdefault(df, {})
    if max_rows not in known:
        rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(_row_bytes(df))).first()
        known[max_rows] = rows, size or 0
    return known[max_rows]


def bounded_broadcast(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
    part_of: DataFrame | None = None,
) -> DataFrame:
    """Hints ``df`` for broadcast only after checking it holds at most ``max_rows`` rows
    and about ``max_bytes`` bytes.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the
    table turns out to be large; in that case the DataFrame is returned unhinted and
    Catalyst plans a shuffle join (adaptive execution may still broadcast it later).
    If ``df`` is made of rows and columns of another table, name that as ``part_of``: it is
    measured in place of ``df``, and only once for all its parts.
    """
    rows, size = _size(df if part_of is None else part_of, max_rows)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
