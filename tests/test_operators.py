"""Operators checked against brute force on small inputs built here,
including a hot group and a long chain."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.graph import connected_components
from orderlake.operators.ranking import ordinal_positions, positions_within
from orderlake.operators.spread import spread
from orderlake.operators.versions import latest_per_key
from tests.test_plans import plan_text


def test_positions_within_a_hot_group_match_row_number(spark):
    # one key holds most rows; a NULL key forms its own group
    rows = [(0, i) for i in range(3000)] + [(k, i) for k in range(1, 50) for i in range(7)] + [(None, i) for i in range(5)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = positions_within(df, ["k"], [F.desc("v")], "pos", partitions=8).select("k", "v", "pos")
    want = df.select("k", "v", (F.row_number().over(Window.partitionBy("k").orderBy(F.desc("v"))) - 1).alias("pos"))
    def key(r):
        return (r.k is None, r.k or 0, r.v, r.pos)

    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_ordinal_positions_match_row_number(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(2000)], "a int, b int")
    got = ordinal_positions(df, [F.desc("a"), F.asc("b")], "pos", partitions=6)
    want = df.select("a", "b", (F.row_number().over(Window.orderBy(F.desc("a"), F.asc("b"))) - 1).alias("pos"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_components_resolve_long_chains(spark):
    # a chain 0-1-2-...-59 through shared keys, plus a separate pair and a loner
    links = [(i, f"k{i}") for i in range(60)] + [(i + 1, f"k{i}") for i in range(59)]
    links += [(100, "x"), (101, "x"), (102, None)]
    items = spark.createDataFrame([(i,) for i in list(range(60)) + [100, 101, 102]], "id int")
    comp = {r.id: r.component for r in connected_components(items, spark.createDataFrame(links, "id int, key string")).collect()}
    assert all(comp[i] == 0 for i in range(60))
    assert comp[100] == comp[101] == 100 and comp[102] == 102


def test_latest_per_key_keeps_latest_of_hot_key(spark):
    rows = [(1, t, f"v{t}") for t in range(5000)] + [(2, 1, "a"), (2, 3, "b")]
    df = spark.createDataFrame(rows, "id int, t int, v string").repartition(7)
    got = {r.id: r.v for r in latest_per_key(df, ["id"], "t").collect()}
    assert got == {1: "v4999", 2: "b"}


def test_spread_keeps_tasks_small_and_keys_together(spark):
    df = spark.range(3000).selectExpr("id div 3 as k").withColumn("task", F.lit(0))
    dealt = spread(df, 3000, 300, "k").withColumn("task", F.spark_partition_id())
    assert dealt.groupBy("k").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()
    sizes = [r["count"] for r in dealt.groupBy("task").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) < 600
    assert spread(df.limit(0), 0, 300, "k").isEmpty()
