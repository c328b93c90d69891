"""Build parameters: cutoff, calendar start, markup, tier thresholds, run date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BuildParams:
    """Constants of one build of the mart.

    The defaults are the business rules of the mart: lines from 2023-01-01 on
    are staged, retail revenue is estimated at a 20% markup on wholesale
    revenue, stores with 100,000 dollars are Gold and 25,000 Silver, and a
    store is active if it ordered within 180 days of the run date.
    """

    as_of: dt.date
    since: dt.date = dt.date(2023, 1, 1)
    calendar_start: dt.date = dt.date(2020, 1, 1)
    markup: float = 1.20
    gold_threshold: float = 100000.0
    silver_threshold: float = 25000.0
    active_days: int = 180

    def with_as_of(self, as_of: dt.date) -> "BuildParams":
        return replace(self, as_of=as_of)


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def params_from_runs(build_runs: DataFrame | None) -> BuildParams:
    """Parameters of the latest successful scheduled build.

    The schedule table records what every weekly build used. Reading the
    newest successful row makes an ad-hoc run reproduce the scheduled one.
    Without a schedule the run date is today (UTC) and the defaults apply.
    Only one row reaches the driver.
    """
    if build_runs is None:
        return BuildParams(as_of=today_utc())
    row = (
        build_runs.where(F.col("status") == "succeeded")
        .orderBy(F.col("as_of").desc(), F.col("run_id").desc())
        .select("as_of", "since", "calendar_start", "markup", "gold_threshold",
                "silver_threshold", "active_days")
        .limit(1)
        .collect()
    )
    if not row:
        return BuildParams(as_of=today_utc())
    r = row[0]
    return BuildParams(
        as_of=r["as_of"],
        since=r["since"],
        calendar_start=r["calendar_start"],
        markup=float(r["markup"]),
        gold_threshold=float(r["gold_threshold"]),
        silver_threshold=float(r["silver_threshold"]),
        active_days=int(r["active_days"]),
    )
