"""Parquet stores with all-or-nothing replacement.

A store is written to a staging folder next to its target and only moved into place
once the Spark job has committed, so readers never see a half-written table. The table
it replaces is first moved aside. A job stopped between the two moves leaves it there,
and the next job on that store puts it back (``table_exists``, ``restore_partitions``).
One job at a time may write a store.

Paths go through the Hadoop FileSystem of the session. Folders must be renamed in one
step, as on local disks and HDFS; on plain object stores a rename copies file by file,
and a reader may meet a part of the new table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class TargetExistsError(RuntimeError):
    """Raised when a store already exists and overwriting was not asked for."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _retired(target: str, kind: str) -> str:
    """A new place next to ``target`` for what is being replaced; later ones sort last."""
    return f"{target.rstrip('/')}.{kind}-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def _left_aside(spark: SparkSession, target: str, kind: str) -> list[str]:
    """What stopped jobs moved aside and never put back or removed, newest first."""
    fs, jtarget = _fs(spark, target.rstrip("/"))
    if jtarget.getParent() is None or not fs.exists(jtarget.getParent()):
        return []
    beside = [status.getPath() for status in fs.listStatus(jtarget.getParent())]
    return sorted((str(p) for p in beside if p.getName().startswith(f"{jtarget.getName()}.{kind}-")), reverse=True)


def table_exists(spark: SparkSession, target: str) -> bool:
    """Whether a table is stored at ``target``, after putting back one that a stopped job left aside."""
    if path_exists(spark, target):
        return True
    aside = _left_aside(spark, target, "retired")
    if aside:
        _rename(spark, aside[0], target)
    return bool(aside)


def restore_partitions(spark: SparkSession, target: str) -> None:
    """Puts back the partitions of ``target`` that a stopped :func:`replace_partitions` left aside."""
    for aside in _left_aside(spark, target, "partitions-retired"):
        fs, jaside = _fs(spark, aside)
        for status in fs.listStatus(jaside):
            name = status.getPath().getName()
            if not path_exists(spark, f"{target.rstrip('/')}/{name}"):
                _rename(spark, f"{aside}/{name}", f"{target.rstrip('/')}/{name}")


def _delete(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def same_location(spark: SparkSession, a: str, b: str) -> bool:
    """True when two paths name the same fully qualified location."""
    fs_a, pa = _fs(spark, a)
    fs_b, pb = _fs(spark, b)
    return str(fs_a.makeQualified(pa)) == str(fs_b.makeQualified(pb))


def write_parquet_atomic(
    df: DataFrame,
    target: str,
    overwrite: bool = False,
    partition_by: list[str] | None = None,
) -> None:
    """Writes ``df`` as one Parquet table at ``target``, replacing it whole or not at all.

    Fails with ``TargetExistsError`` before any work if ``target`` exists and
    ``overwrite`` is false. The staging folder is created by this call and removed
    only by it.
    """
    spark = df.sparkSession
    if table_exists(spark, target) and not overwrite:
        raise TargetExistsError(f"{target} already exists; pass overwrite=True to replace it")
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(staging)
    except BaseException:
        _delete(spark, staging)
        raise
    swap_in(spark, staging, target)


def swap_in(spark: SparkSession, staging: str, target: str) -> None:
    """Puts a finished staging folder in the place of ``target``, which goes once the new one is there."""
    retired = None
    if path_exists(spark, target):
        retired = _retired(target, "retired")
        _rename(spark, target, retired)
    _rename(spark, staging, target)
    if retired is not None:
        _delete(spark, retired)


def delete_own(spark: SparkSession, path: str) -> None:
    """Removes a staging folder that the calling job created in this run."""
    _delete(spark, path)


def move_partitions(spark: SparkSession, staging: str, target: str, order: list[str] | None = None) -> None:
    """Moves every ``column=value`` folder of a finished staging write into ``target``.

    Each move is one rename, so a partition appears in the target whole or not at all.
    An existing partition of the same name is never overwritten. ``order`` lists the
    partitions' values in the order in which they are to appear.
    """
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils

    def place(status) -> int:
        value = names.unescapePathName(status.getPath().getName().partition("=")[2])
        return order.index(value) if order and value in order else 0

    fs, jstaging = _fs(spark, staging)
    _, jtarget = _fs(spark, target)
    fs.mkdirs(jtarget)
    for status in sorted(fs.listStatus(jstaging), key=place):
        name = status.getPath().getName()
        if not status.isDirectory() or name.startswith("_") or name.startswith("."):
            continue
        dst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jtarget, name)
        if fs.exists(dst):
            raise TargetExistsError(f"partition {name} already exists in {target}")
        if not fs.rename(status.getPath(), dst):
            raise OSError(f"could not move {status.getPath()} to {dst}")


def append_parquet(df: DataFrame, path: str) -> None:
    """Appends ``df`` to the Parquet table at ``path``; the new files appear at job commit."""
    df.write.mode("append").parquet(path)


def replace_partitions(spark: SparkSession, staging: str, target: str) -> None:
    """Swaps every ``column=value`` folder of a finished staging write into ``target``.

    A partition already in the target is moved aside, next to the table, and removed once
    the new one is in its place, so each partition is replaced whole; partitions the staging
    write does not hold are left alone.
    """
    fs, jstaging = _fs(spark, staging)
    fs.mkdirs(_fs(spark, target)[1])
    aside = _retired(target, "partitions-retired")
    fs.mkdirs(_fs(spark, aside)[1])
    for status in fs.listStatus(jstaging):
        name = status.getPath().getName()
        if not status.isDirectory() or name.startswith("_") or name.startswith("."):
            continue
        place = f"{target.rstrip('/')}/{name}"
        if path_exists(spark, place):
            _rename(spark, place, f"{aside}/{name}")
        _rename(spark, f"{staging}/{name}", place)
    _delete(spark, aside)
