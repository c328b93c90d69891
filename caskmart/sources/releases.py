"""Releases: one commit that switches all tables of a mart at once.

A release is itself a stored table, `<root>/releases`, with one row per table of the mart
that names the version to read. Tables are written first, each into a fresh version; the
release is published last. Whoever reads through it sees all tables of one release, the
old one or the new one, however long the build takes and wherever it may stop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caskmart.sources import tables

RELEASE_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False), *tables.COMMIT_SCHEMA.fields])


@dataclass(frozen=True)
class Release:
    """The versions of a mart's tables that belong together."""

    commits: dict[str, tables.Commit]
    note: str | None

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return tables.read_commit(spark, self.commits[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish_release(spark: SparkSession, root: str, commits: dict[str, tables.Commit], note: str | None = None) -> Release:
    """Make these versions the ones that readers of the mart see."""
    rows = [(name, *commit.record()) for name, commit in commits.items()]
    tables.write_table(spark.createDataFrame(rows, RELEASE_SCHEMA).coalesce(1), table_path(root, "releases"), note=note)
    return Release(dict(commits), note)


def current_release(spark: SparkSession, root: str) -> Release | None:
    """What readers of the mart at `root` see now, or None before its first release."""
    commit = tables.latest_commit(spark, table_path(root, "releases"))
    if commit is None:
        return None
    rows = [r.asDict() for r in tables.read_commit(spark, commit).collect()]  # one row per table of the mart
    return Release({r["table_name"]: tables.Commit.from_record(table_path(root, r["table_name"]), r) for r in rows}, commit.note)
