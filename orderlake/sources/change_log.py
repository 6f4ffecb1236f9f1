"""A numbered list of small values, kept as one JSON file each.

The last value says which folders hold a table's rows, so readers switch to new
folders in one step.  A change is made for the value it was based on: the file of
the next number is created only if no other run has created it.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderlake.sources.files import is_missing_path

ENTRY = "number long, value string"
_ADDING = threading.Lock()  # runs of one process take turns, whatever the file system


def last_change(spark: SparkSession, log: str) -> tuple[int, Any]:
    """The last number and value, or ``(-1, None)`` before the first change."""
    try:
        last = spark.read.schema(ENTRY).json(log).orderBy(F.desc("number")).first()
    except Exception as e:
        if is_missing_path(e):
            return -1, None
        raise
    return (last.number, json.loads(last.value)) if last else (-1, None)


def add_change(spark: SparkSession, log: str, number: int, value: Any) -> bool:
    """Add ``value`` under ``number``; False when another run has used the number.

    The file appears with its whole text by a rename that never overwrites.  HDFS
    does this atomically.  A local file system first looks for the file and then
    renames, and object stores copy, so there runs of different processes that add
    the same number within that moment are not told apart."""
    fs = spark._jvm.org.apache.hadoop.fs
    draft, target = fs.Path(f"{log}/_{uuid.uuid4().hex}"), fs.Path(f"{log}/{number:012d}.json")
    conf = spark._jsc.hadoopConfiguration()
    out = draft.getFileSystem(conf).create(draft)
    out.write(bytearray(json.dumps({"number": number, "value": json.dumps(value)}).encode()))
    out.close()
    files = fs.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    no_options = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    try:
        with _ADDING:
            files.rename(draft, target, no_options)
    except Exception as e:
        files.delete(draft, False)
        if "FileAlreadyExistsException" in str(e):
            return False
        raise
    return True


def change(spark: SparkSession, log: str, edit: Callable[[Any], Any]) -> Any:
    """Add what ``edit`` makes of the last value.  If another run is faster,
    ``edit`` gets that run's value; it may raise to give up."""
    while True:
        number, value = last_change(spark, log)
        value = edit(value)
        if add_change(spark, log, number + 1, value):
            return value
