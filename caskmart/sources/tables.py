"""Table sinks that publish a table whole or not at all.

A stored table is a folder:

    <path>/_data/<version>/...        Parquet files written by one run
    <path>/_commits/version=<version> one small Parquet record per commit

A run writes its files into a fresh version folder and, only after Spark has
committed that write, appends a commit record naming it. Readers resolve the
newest commit by its name and read that one record, so they never see a half-written table, and a run that stops
part way leaves only an unreferenced folder: running it again publishes the
same table. Old versions stay on storage for rollback; their retention is an
operations choice, so nothing here deletes data.

Month-partitioned tables record, per month, which version folder holds that
month. An incremental run rewrites only the months that change and keeps
pointing at the old folders for the rest.

Row counts and the list of written months are collected while the data is
written (Spark's `Observation` metrics, taken in the writing tasks), so
publishing costs no extra pass.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskmart.session import shared_dir

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("partition_col", T.StringType(), True),
        T.StructField("parts", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("schema_json", T.StringType(), False),
        T.StructField("note", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ContractError(ValueError):
    """A table's columns or types differ from its declared contract."""


@dataclass(frozen=True)
class Commit:
    """One published version of a table."""

    path: str
    version: str
    partition_col: str | None
    parts: dict[str, str] | None
    schema: T.StructType
    note: str | None
    rows: int | None

    @staticmethod
    def from_record(path: str, r: dict) -> "Commit":
        return Commit(path, r["version"], r["partition_col"], dict(r["parts"]) if r["parts"] else None,
                      T.StructType.fromJson(json.loads(r["schema_json"])), r["note"], r.get("rows"))

    def record(self) -> tuple:
        """The values of a commit record, dated now."""
        return (self.version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), self.partition_col,
                self.parts, self.schema.json(), self.note, self.rows)


def new_version() -> str:
    # Sorts by time; the random tail keeps concurrent writers apart.
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def contract_report(df: DataFrame, contract: T.StructType) -> list[tuple[str, str | None, str | None, bool]]:
    """(column, expected type, actual type, matches) for every column name in
    the contract or the frame. Names compare exactly; nullability is ignored
    because Parquet reads do not keep it."""
    expected = {f.name: f.dataType.simpleString() for f in contract.fields}
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    names = [f.name for f in contract.fields] + [
        f.name for f in df.schema.fields if f.name not in expected
    ]
    rows = []
    for name in names:
        e, a = expected.get(name), actual.get(name)
        rows.append((name, e, a, e is not None and a is not None and e == a))
    return rows


def check_contract(df: DataFrame, contract: T.StructType) -> None:
    """Raise ContractError unless names, order and types match the contract."""
    bad = [r for r in contract_report(df, contract) if not r[3]]
    order_ok = [f.name for f in df.schema.fields] == [f.name for f in contract.fields]
    if bad or not order_ok:
        raise ContractError(f"contract mismatch: {bad or 'column order differs'}")


def _commits_path(path: str) -> str:
    return f"{path.rstrip('/')}/_commits"


def _data_path(path: str, version: str) -> str:
    return f"{path.rstrip('/')}/_data/{version}"


def _is_missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def commit_log(spark: SparkSession, path: str) -> DataFrame | None:
    """Every commit record of a table, or None if it was never committed."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(path))
        log.schema  # resolves the folder now
        return log
    except Exception as exc:
        if _is_missing(exc):
            return None
        raise


def latest_commit(spark: SparkSession, path: str) -> Commit | None:
    """The newest commit of a table, or None if it has none yet. Versions sort
    by time, so it is found among the file names and only its record is read."""
    log = commit_log(spark, path)
    versions = [f.rsplit("/version=", 1)[1].split("/")[0] for f in log.inputFiles()] if log is not None else []
    if not versions:
        return None
    commits = _commits_path(path)
    newest = spark.read.schema(COMMIT_SCHEMA).option("basePath", commits).parquet(f"{commits}/version={max(versions)}")
    return Commit.from_record(path, newest.first().asDict())


def _append_commit(spark: SparkSession, commit: Commit) -> Commit:
    (spark.createDataFrame([commit.record()], COMMIT_SCHEMA).coalesce(1)
     .write.mode("append").partitionBy("version").parquet(_commits_path(commit.path)))
    return commit


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish `df` as a session view without storing it; readers of the
    view always see the current plan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_table(df: DataFrame, path: str, *, contract: T.StructType | None = None,
                note: str | None = None) -> Commit:
    """Replace a table with `df`, whole or not at all."""
    if contract is not None:
        check_contract(df, contract)
    version = new_version()
    obs = Observation(f"rows_{version}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(_data_path(path, version))
    rows = int(obs.get["rows"])
    return _append_commit(df.sparkSession, Commit(path, version, None, None, df.schema, note, rows))


def write_clustered(df: DataFrame, path: str, cols: list[str], *,
                    contract: T.StructType | None = None, note: str | None = None) -> Commit:
    """Replace a table with its rows clustered by `cols`: files hold
    contiguous, non-overlapping key ranges and are sorted by the keys, so
    readers filtering on them skip whole files and row groups by their
    min/max statistics.

    Meant for dimension-sized tables. The input is checkpointed first (a
    reliable checkpoint in the session's shared folder), so the range
    partitioner samples the stored rows instead of recomputing the input."""
    shared_dir(df.sparkSession)
    settled = df.checkpoint(eager=True)
    clustered = settled.repartitionByRange(*cols).sortWithinPartitions(*cols)
    return write_table(clustered, path, contract=contract, note=note)


def write_parts(df: DataFrame, path: str, part_col: str, part: Column, *, contract: T.StructType | None = None,
                only: Iterable[str] | None = None, previous: Commit | None = None, note: str | None = None,
                in_place: DataFrame | None = None) -> Commit:
    """Store `df` in parts, one for each value of `part`.

    With `only=None` the whole table is replaced and parts no longer present
    disappear. With a list of parts, only those are replaced in the version
    `previous` by the rows of `df` (which must lie in them); parts that end up
    empty are dropped and all others are kept as stored.

    Rows are rebalanced on the part before writing: adaptive execution splits
    a large part across several tasks and packs small ones together, so files
    stay near the advisory size at any scale.

    `in_place` are more rows to store, as read from stored parts. The tasks that
    read them write them, without a shuffle: a file of one part stays one.
    """
    if contract is not None:
        check_contract(df, contract)
        check_contract(df if in_place is None else in_place, contract)
    version = new_version()
    obs = Observation(f"parts_{version}")
    rebalanced = df.withColumn(part_col, part).hint("rebalance", part_col)
    if in_place is not None:
        rebalanced = in_place.withColumn(part_col, part).unionByName(rebalanced)
    # Observed after the shuffle, in the writing tasks themselves: metrics of a
    # map stage could count twice if a lost executor forces it to run again.
    observed = rebalanced.observe(
        obs, F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.coalesce(F.col(part_col).cast("string"), F.lit(NULL_PARTITION))).alias("parts"))
    observed.write.mode("errorifexists").partitionBy(part_col).parquet(_data_path(path, version))
    metrics = obs.get
    kept = {} if only is None or previous is None else {p: v for p, v in (previous.parts or {}).items() if p not in set(only)}
    rows = None if only is not None else int(metrics["rows"])
    return _append_commit(df.sparkSession, Commit(path, version, part_col, kept | {p: version for p in metrics["parts"]}, df.schema, note, rows))


def write_by_month(df: DataFrame, path: str, date_col: str, *,
                   contract: T.StructType | None = None,
                   months: Iterable[str] | None = None,
                   note: str | None = None) -> Commit:
    """Store `df` partitioned by the first day of the month of `date_col`, as a whole or,
    with a list of months (ISO first days), in the table's current version."""
    previous = None if months is None else latest_commit(df.sparkSession, path)
    return write_parts(df, path, f"{date_col}_month", F.trunc(F.col(date_col), "month"), contract=contract,
                       only=months, previous=previous, note=note)


def append_partition(df: DataFrame, path: str, part_col: str, value: str, *,
                     note: str | None = None) -> Commit:
    """Add `df` to a table as the partition `part_col=value` (replacing that
    partition if it exists), keeping every other partition as stored.
    Appending costs the new rows only, however large the table has grown."""
    spark = df.sparkSession
    version = new_version()
    obs = Observation(f"rows_{version}")
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).withColumn(part_col, F.lit(value))
     .write.mode("errorifexists").partitionBy(part_col).parquet(_data_path(path, version)))
    previous = latest_commit(spark, path)
    parts = dict(previous.parts or {}) if previous else {}
    if int(obs.get["rows"]) > 0:
        parts[value] = version
    return _append_commit(spark, Commit(path, version, part_col, parts, df.schema, note, None))


def read_commit(spark: SparkSession, commit: Commit, first: dt.date | None = None,
                last: dt.date | None = None, only: Iterable[str] | None = None) -> DataFrame:
    """Read one committed version; for a month-partitioned table, only the
    month folders overlapping [first, last] (and, if given, named in `only`)
    are listed and scanned. Returns the data columns, without the month."""
    if commit.partition_col is None:
        return spark.read.schema(commit.schema).parquet(_data_path(commit.path, commit.version))
    lo = first.replace(day=1) if first else None
    wanted = set(only) if only is not None else None
    folders = []
    for month, version in sorted((commit.parts or {}).items()):
        if wanted is not None and month not in wanted:
            continue
        if lo or last:
            if month == NULL_PARTITION:
                continue
            m = dt.date.fromisoformat(month)
            if (lo and m < lo) or (last and m > last):
                continue
        folders.append(f"{_data_path(commit.path, version)}/{commit.partition_col}={month}")
    if not folders:
        return spark.createDataFrame([], commit.schema)
    return spark.read.schema(commit.schema).parquet(*folders)


def stored_columns(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table with the columns and types that its files have, whatever was declared."""
    commit = latest_commit(spark, path)
    folders = [f"{_data_path(path, version)}/{commit.partition_col}={part}" for part, version in (commit.parts or {}).items()]
    return spark.read.parquet(*(folders or [_data_path(path, commit.version)]))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a stored table (data columns only)."""
    return read_months(spark, path)


def read_months(spark: SparkSession, path: str, first: dt.date | None = None,
                last: dt.date | None = None, only: Iterable[str] | None = None) -> DataFrame:
    """The current version of a table, restricted to months as in `read_commit`."""
    commit = latest_commit(spark, path)
    if commit is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return read_commit(spark, commit, first, last, only)
