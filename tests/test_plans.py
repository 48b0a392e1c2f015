"""Physical plans: broadcast lookup joins, pushed filters, pruned scans, top-k without a full
sort, no Python in the hot path."""

import contextlib
import io
import re

from tardyjet.operators import metrics
from tardyjet.plans import folder_queries as fq


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def test_enrichment_broadcasts_every_lookup_and_never_shuffles_flights(spark, sf001):
    plan = _plan(fq.flight_enrichment(spark, sf001))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 3
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_uses_take_ordered_and_pushes_the_city_filter(spark, sf001):
    plan = _plan(fq.top_airlines_to_city(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "StringContains(description,New York)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(fq.delay_rate_by_airline(spark, sf001))
    flight_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<op_carrier")]
    assert flight_scan and "dest_city_name" not in flight_scan[0] and "arr_delay" not in flight_scan[0]


def test_stored_table_filters_reach_the_scan(spark, sf001, tmp_path):
    from tardyjet.plans import jobs

    target = str(tmp_path / "enriched")
    jobs.flight_import(spark, sf001, target)
    plan = _plan(metrics.flown_pair_parts(jobs.read_enriched(spark, target)))
    assert "PushedFilters: [Not(EqualNullSafe(IsCancelled,true))" in plan
    # the reports share those sums instead of reading the table again
    assert "Scan parquet" not in _plan(jobs.run_report(spark, target))


def test_delay_rate_shuffles_once(spark, sf001):
    plan = _plan(fq.delay_rate_by_airline(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_broadcast_only_below_the_size_bound(spark):
    from tardyjet.session import bounded_broadcast

    big = spark.range(10).selectExpr("id AS k", "repeat('x', 100) AS v")
    other = spark.range(1000).selectExpr("id AS k")
    small_plan = _plan(other.join(bounded_broadcast(big, max_rows=20), "k"))
    assert "BroadcastHashJoin" in small_plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        by_rows = _plan(other.join(bounded_broadcast(big, max_rows=5), "k"))
        by_bytes = _plan(other.join(bounded_broadcast(big, max_rows=20, max_bytes=500), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in by_rows and "BroadcastHashJoin" not in by_bytes
