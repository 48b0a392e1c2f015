"""Rows joined with their groups, large and small ones."""

from pyspark.sql import functions as F

from tardyjet.llm.storage import join_groups, stored


def test_rows_of_large_and_small_groups(spark):
    # one group of 2,000 rows, 500 pairs, and rows whose group isn't asked for
    rows = spark.range(4000).selectExpr("id", "case when id < 2000 then -1 when id < 3000 then id div 2 else -2 end as key")
    groups = stored(rows.where("key <> -2").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last")), "test-groups")
    found = {r.id: (r.key, r.n, r.last) for r in join_groups(rows, groups, "key", "n").collect()}
    assert found == {i: (-1, 2000, 1999) if i < 2000 else (i // 2, 2, i | 1) for i in range(3000)}
    assert join_groups(rows, groups.limit(0), "key", "n").count() == 0
