"""Intermediate tables of the corpus operators, kept in the shared run folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.workspace import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under ``spark.checkpoint.dir`` and reads it back.

    This cuts the lineage, so a lost executor costs no recomputation, and it
    gives the planner the real size of the table."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SLOTS = 1 << 20


def likely_rows(df: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """``df`` without most rows whose key ``wanted`` lacks, and with all others.

    Keys are told apart by one of ``SLOTS`` hash slots, so what is broadcast has a
    bound.  Before a join, this keeps texts that are not wanted from being moved."""
    slot = lambda k: F.pmod(F.xxhash64(k), F.lit(SLOTS)).alias("_slot")
    return df.select("*", slot(key)).join(F.broadcast(wanted.select(slot(wanted_key)).distinct()), "_slot", "left_semi").drop("_slot")
