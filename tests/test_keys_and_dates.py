"""Keys that a serving table would refuse, and strict dates."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlake.functions import parse_iso_or_fail
from orderlake.operators.keys import key_violations, store_keys


def test_null_repeated_and_stored_keys_are_reported(spark, scratch):
    stored = store_keys(spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "id int"), F.col("id"), "keys_held", f"{scratch}/keys", buckets=4)
    assert sorted(r.key for r in stored.collect()) == [1, 2, 9]
    batch = spark.createDataFrame([("2",), ("3",), ("3",), ("9",), ("9",), ("x",), (None,), ("4",)], "id string")
    key = F.expr("try_cast(id as bigint)")
    within = {(None, "id_null", 2), (3, "id_repeated", 2), (9, "id_repeated", 2)}
    assert {tuple(r) for r in key_violations(batch, key).collect()} == within
    found = key_violations(batch, key, stored, buckets=4).collect()
    assert len(found) == 5 and {tuple(r) for r in found} == within | {(2, "id_stored", 1), (9, "id_stored", 2)}
    assert key_violations(batch.limit(0), key, stored, buckets=4).count() == 0


def test_stored_keys_are_not_shuffled(spark, scratch):
    stored = store_keys(spark.range(1000), F.col("id"), "keys_in_place", f"{scratch}/keys", buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = key_violations(spark.range(500, 1500), F.col("id"), stored, buckets=4)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan[plan.index("SortMergeJoin") :].splitlines()
    assert "Bucketed: true" in next(line for line in lines if "FileScan parquet" in line)
    # The plan marks lines of a join's first side, here the batch, with a colon.
    exchanges = [line.split("Exchange")[0] for line in lines if "Exchange" in line]
    assert exchanges and all(":" in before for before in exchanges)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_iso_dates_fail(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        read = lambda text: spark.createDataFrame([(text,)], "t string").select(parse_iso_or_fail("t", "day")).first()[0]
        assert str(read("2024-02-29")) == "2024-02-29" and read(None) is None
        for text in ("2023-02-29", "2024-2-9", "2/9/2024", "", "2024-02-09 10:00"):
            with pytest.raises(PySparkException, match="day: text is not"):
                read(text)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
