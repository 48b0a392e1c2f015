"""Steps whose memory must not grow with the files that they read."""

import datetime
import re

import pytest

from tardyjet.operators import  models
from tardyjet.plans import matched_buckets

PLANS = "fl_date timestamp_ntz, op_carrier_airline_id long, op_carrier_fl_num int, origin_airport_id long, dest_airport_id long"


def _stored_plans(plans):
    """Plans as they are dealt when they are stored in buckets."""
    measured = plans.selectExpr("*", *(f"0 AS {c}" for c in matched_buckets.PLAN_MEASURES))
    return matched_buckets.distinct_plans(measured, 16).repartition(16, *matched_buckets.PLAN_KEY)


def test_training_rows_from_one_large_file_are_split(spark):
    flights = spark.range(0, 200_000, 1, 1).selectExpr("id AS FL_DATE", *(f"id % 97 AS {c}" for c in models.CODES))
    adaptive = "spark.sql.adaptive"
    sizes = {f"{adaptive}.advisoryPartitionSizeInBytes": "64k", f"{adaptive}.coalescePartitions.minPartitionSize": "64k"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        parts = models._in_even_parts(flights)
        assert parts.rdd.getNumPartitions() > 1 and parts.count() == 200_000
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)


def test_buckets_grow_in_number_with_the_tables(spark):
    few, many = (matched_buckets.bucket_count(spark, rows) for rows in (1000, 60_000_000))
    assert few == int(spark.conf.get("spark.sql.shuffle.partitions")) and 60_000_000 / many <= matched_buckets.ROWS_PER_BUCKET
