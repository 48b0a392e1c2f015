"""Stored tables: all-or-nothing imports, partitioned stores, per-file loads, merges, snapshots."""

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_rows import assert_same_rows, rows_of_spark
from tardyjet.operators.reports import punctuality_report
from tardyjet.plans import folder_queries as fq
from tardyjet.plans import jobs
from tardyjet.sources import store, tables


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_import_refuses_existing_target_and_replaces_on_overwrite(spark, sf001, scratch):
    target = os.path.join(scratch, "enriched")
    first = jobs.flight_import(spark, sf001, target)
    assert first.row_count == fq.imported_row_count(spark, sf001).first().RowCount
    with pytest.raises(store.TargetExistsError):
        jobs.flight_import(spark, sf001, target)
    again = jobs.flight_import(spark, sf001, target, overwrite=True)
    assert again.row_count == first.row_count == spark.read.parquet(target).count()
    assert not [p for p in os.listdir(scratch) if "staging" in p or "retired" in p]


def test_import_and_report_reads_the_stored_table(spark, sf001, scratch):
    target = os.path.join(scratch, "enriched")
    got = rows_of_spark(jobs.import_and_report(spark, sf001, target))
    direct = punctuality_report(fq.flight_enrichment(spark, sf001))
    assert_same_rows(got, rows_of_spark(direct))
    assert len(got) == 9


def test_command_line_imports_then_prints_reports(spark, scratch, capsys):
    from tardyjet.__main__ import main

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    target = os.path.join(scratch, "cli")
    assert main([folder, target, "--k", "2"]) == 0
    out = capsys.readouterr().out
    assert f"Imported {spark.read.parquet(target).count()} rows" in out
    assert out.count("% delays") == 2 and out.count(" flights") >= 1 and out.count("min (avg)") == 2


def _stop_at_move(monkeypatch, number):
    """Makes the given move of a folder fail, as if the job had been stopped there."""
    moves, rename = [], store._rename

    def stopping(spark, src, dst):
        moves.append(dst)
        if len(moves) == number:
            raise KeyboardInterrupt
        rename(spark, src, dst)

    monkeypatch.setattr(store, "_rename", stopping)


@pytest.mark.parametrize("move", [1, 2])
def test_stopped_overwrite_keeps_the_previous_table(spark, scratch, monkeypatch, move):
    target = os.path.join(scratch, "numbers")
    store.write_parquet_atomic(spark.range(3), target)
    with monkeypatch.context() as stopped:
        _stop_at_move(stopped, move)
        with pytest.raises(KeyboardInterrupt):
            store.write_parquet_atomic(spark.range(5), target, overwrite=True)
    with pytest.raises(store.TargetExistsError):
        store.write_parquet_atomic(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3
    store.write_parquet_atomic(spark.range(5), target, overwrite=True)
    assert spark.read.parquet(target).count() == 5


def test_reload_binds_stored_columns_by_name(spark, scratch):
    # Made-up stored tables: other order, case and types, and one column too many or too few.
    enriched = fq.flight_enrichment(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    shuffled = enriched.select(*reversed(enriched.columns)).withColumnRenamed("AirlineDesc", "airlinedesc")
    shuffled = shuffled.withColumns({"ArrivalDelay": F.col("ArrivalDelay").cast("long"), "extra": F.lit(1)})
    shuffled.write.parquet(f"{scratch}/shuffled")
    reloaded = jobs.read_enriched(spark, f"{scratch}/shuffled")
    assert reloaded.dtypes == enriched.dtypes
    assert_same_rows(rows_of_spark(reloaded), rows_of_spark(enriched))
    enriched.drop("DestAirportDesc").write.parquet(f"{scratch}/short")
    with pytest.raises(ValueError, match="DestAirportDesc"):
        jobs.read_enriched(spark, f"{scratch}/short")
