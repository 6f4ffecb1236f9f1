"""Staged records in batches, each the owner of an arrival interval.

A full load owns all time.  A later batch takes its interval over from the earlier
ones: their records that landed in it no longer count.  So a window can be staged
again, overlap a full load or be withdrawn, and every record is read once.  Batches
are written to new folders and join the list of batches in one step.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.change_log import change, last_change
from orderlake.sources.files import EmptyInputError, write_counted

ALWAYS = (dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc))
Interval = tuple[dt.datetime, dt.datetime]


def _micros(time: dt.datetime) -> int:
    """Microseconds since 1970; a time without a zone is meant as UTC."""
    time = time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)
    return (time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _add(batches: list[dict] | None, folder: str | None, interval: Interval) -> list[dict]:
    """The list with a batch that takes over ``interval`` [start, end); batches
    that it covers whole are dropped."""
    start, end = map(_micros, interval)
    if start >= end:
        raise ValueError("an arrival interval must end after it starts")
    kept = [b for b in batches or [] if b["start"] < start or b["end"] > end]
    return [*kept, {"folder": folder, "start": start, "end": end}]


def write_batch(records: DataFrame, folder: str) -> tuple[str, int]:
    """Write ``records`` to a new folder that is not listed yet; returns the
    folder and how many rows it holds."""
    path = f"{folder}/{uuid.uuid4().hex}"
    return path, write_counted(records, path)


def list_batch(spark: SparkSession, log: str, path: str, interval: Interval = ALWAYS) -> None:
    """List a written batch, which takes its interval over."""
    change(spark, log, lambda batches: _add(batches, path, interval))


def list_load(spark: SparkSession, log: str, path: str, seen: list[dict], loaded_at: dt.datetime) -> None:
    """List the batch of a full load that began when the batches ``seen`` were
    listed.  It replaces those and the batches of older loads.  Windows staged
    since, and newer loads, go on counting."""
    start, end, at = *map(_micros, ALWAYS), _micros(loaded_at)

    def edit(batches: list[dict] | None) -> list[dict]:
        later = [b for b in batches or [] if b not in seen and b.get("loaded_at", at + 1) > at]
        covered = any(b["start"] <= start and b["end"] >= end for b in later)
        return later if covered else [{"folder": path, "start": start, "end": end, "loaded_at": at}, *later]

    change(spark, log, edit)


def stage_batch(records: DataFrame, folder: str, log: str, interval: Interval = ALWAYS) -> int:
    """Stage ``records``, which must hold all that landed in the interval, and
    return how many rows were written.  Without an interval they replace all
    staged records."""
    path, written = write_batch(records, folder)
    list_batch(records.sparkSession, log, path, interval)
    return written


def withdraw_interval(spark: SparkSession, log: str, interval: Interval) -> None:
    """Take all records that landed in the interval out of the staged ones."""
    change(spark, log, lambda batches: _add(batches, None, interval))


def _landed_in(start: int, end: int):
    at = F.col("received_at")
    return F.coalesce((at >= F.timestamp_micros(F.lit(start))) & (at < F.timestamp_micros(F.lit(end))), F.lit(False))


def read_batches(spark: SparkSession, log: str, interval: Interval | None = None) -> DataFrame:
    """All staged records, or those that landed in the interval.

    Batches that lost nothing to later ones are read in one scan.  If nothing was
    ever staged, or no record is left, that is an error unless an interval is
    given."""
    _, batches = last_change(spark, log)
    scans: dict[tuple, list[str]] = {}
    for i, b in enumerate(batches or []):
        taken = tuple((o["start"], o["end"]) for o in batches[i + 1 :] if o["start"] < b["end"] and b["start"] < o["end"])
        if b["folder"]:
            scans.setdefault(taken, []).append(b["folder"])
    if not scans:
        raise EmptyInputError(f"no staged data listed in {log}")
    rows = None
    for taken, folders in scans.items():
        part = spark.read.parquet(*folders)
        for start, end in taken:
            part = part.where(~_landed_in(start, end))
        rows = part if rows is None else rows.unionByName(part)
    if interval:
        return rows.where(_landed_in(*map(_micros, interval)))
    if rows.isEmpty():
        raise EmptyInputError(f"no staged record is left in {log}")
    return rows
