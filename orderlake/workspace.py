"""Where jobs keep their intermediate and output data, and the run stamp.

Jobs never use a machine-local temporary folder.  Everything they write lives
under the shared folder the cluster names in ``spark.checkpoint.dir`` (the
same folder ``DataFrame.checkpoint`` uses), in a fresh sub-folder per run, so
concurrent runs never collide and a job only ever removes what it wrote.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from orderlake.sources.change_log import change, last_change


class WorkspaceError(RuntimeError):
    pass


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a private folder, since on a
    single machine a local folder is shared by every task.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise WorkspaceError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="orderlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/orderlake/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_timestamp(value: datetime | str | None = None) -> datetime:
    """The one load timestamp of a run, as an aware UTC datetime.

    ``current_timestamp()`` is evaluated once per query, so two actions of one
    run would stamp different times; jobs take this value instead.
    """
    if value is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


@dataclass(frozen=True)
class Lake:
    """Folder layout of one deployment: staged files, serving tables and
    quarantined rows, all below one root URI (any Hadoop file system).

    A release is the folder of the tables that one run writes.  ``published``
    names the release that holds each current table; see :func:`current_release`."""

    root: str
    release: str = ""
    published: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Lake:
        return cls(new_run_dir(spark, name))

    def _folder(self, table: str) -> str:
        release = self.release or self.published.get(table)
        return f"{self.root}/releases/{release}" if release else self.root

    def staged(self, table: str) -> str:
        return f"{self.root}/transformed_data/{table}"

    def serving(self, table: str) -> str:
        return f"{self._folder(table)}/serving/{table}"

    def quarantine(self, table: str) -> str:
        return f"{self._folder(table)}/quarantine/{table}"

    def state(self, name: str) -> str:
        return f"{self.root}/_state/{name}"


SERVING_TABLES = ("customers", "products", "orders")


LOAD_TIME = "load_time"  # listed beside the tables: the run time of the newest load


class ReleaseConflict(RuntimeError):
    """Another run has published a table since this run read it."""


class NewerLoadPublished(ReleaseConflict):
    """A load with a later run time has published; running this one again can't help."""


def current_release(spark: SparkSession, lake: Lake) -> Lake:
    """The lake with the current serving and quarantine tables.  A table that was
    never published is looked for right below the lake's root."""
    _, published = last_change(spark, lake.state("releases"))
    return replace(lake, release="", published=published or {})


def new_release(lake: Lake) -> Lake:
    """Fresh folders for the tables of one run, which no reader sees yet."""
    return replace(lake, release=uuid.uuid4().hex)


def publish_release(
    spark: SparkSession,
    release: Lake,
    tables: Sequence[str] = SERVING_TABLES,
    based_on: Lake | None = None,
    loaded_at: datetime | None = None,
) -> None:
    """Make the release's ``tables`` the current ones, all in one step; other
    tables stay as they are.

    With ``based_on``, the lake as the run first read it, the run fails and
    changes nothing if one of the tables has been published since then.  With
    ``loaded_at``, the run time of a load, it fails if a newer load has published."""
    load = {LOAD_TIME: run_timestamp(loaded_at).isoformat(timespec="microseconds")} if loaded_at else {}

    def switched(published: dict[str, str] | None) -> dict[str, str]:
        published = published or {}
        if load and load[LOAD_TIME] < published.get(LOAD_TIME, ""):
            raise NewerLoadPublished(f"a load of {published[LOAD_TIME]} has published")
        if based_on and any(published.get(t) != based_on.published.get(t) for t in tables):
            raise ReleaseConflict(f"published by another run: {', '.join(tables)}")
        return published | {t: release.release for t in tables} | load

    change(spark, release.state("releases"), switched)
