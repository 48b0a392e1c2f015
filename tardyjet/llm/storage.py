"""Tables written between the steps of a job, and bounded membership bitmaps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardyjet.session import new_work_dir


def stored(df: DataFrame, purpose: str, options: dict | None = None) -> DataFrame:
    """Writes ``df`` as Parquet, with Parquet ``options``, below the cluster's shared folder and reads it back.

    What follows no longer depends on the work that led to ``df``: a lost executor costs no
    recomputation, and several readers share one result. The folder belongs to the job's run
    and can be removed once the job's own result has been written.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` joined with their group; ``groups``, a stored table, has one row per ``key`` and tells its ``size`` in rows.

    Fewer than a thousand groups can each hold over a thousandth of the rows. Those are broadcast, so the rows
    of a large group stay where they are instead of meeting in one task.
    """
    large = F.col(size) * 1000 > (groups.agg(F.sum(size)).first()[0] or 0)
    crowds = F.broadcast(groups.where(large))
    others = rows.join(crowds.select(key), key, "left_anti").join(groups.where(~large), key)
    return rows.join(crowds, key).unionByName(others)


def release_memory() -> None:
    """Gives back what Arrow keeps of freed memory.

    Spark's Python workers stay between tasks and share the executor's memory with it; after texts have
    passed through, each would otherwise hold on to over 100 MB.
    """
    pa.default_memory_pool().release_unused()


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """A function over a task's batches that gives its memory back at the end."""

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return wrapped


def slot_of(value: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(slots))


def membership_bits(values: DataFrame, column: str, slots: int = 1 << 25) -> np.ndarray:
    """A bitmap of the slots that the column's values hash to, as packed bytes.

    It has ``slots`` bits whatever the number of values (4 MB by default), so it may be sent
    to every task. A value whose bit is unset is certainly absent from the column.
    """
    number = slot_of(F.col(column), slots) + 1  # the bitmap functions count from 1
    rows = (
        values.select(F.bitmap_bucket_number(number).alias("bucket"), F.bitmap_bit_position(number).alias("bit"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    bits = np.zeros(max(slots // 8, 4096), dtype=np.uint8)
    for bucket, part in rows:
        bits[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(part, dtype=np.uint8)
    return bits


def has_bit(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
