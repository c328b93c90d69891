"""Run one job from the command line.

    python -m caskmart JOB DATA_DIR [--mart PATH] [--out PATH] [--show N] [--local CORES]

Without --local the job runs in the session that spark-submit configured.
With --out the result is stored there as a table (published whole); without
it, the first N rows are printed. With --mart, build_mart stores the mart there, and
dashboard jobs read it from there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from caskmart import jobs
from caskmart.session import local_session
from caskmart.sources import tables
from caskmart.streaming import jobs as stream_jobs


def registry() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            is_job = list(signature.parameters) in (["spark", "data_dir"], ["spark", "data_dir", "mart_dir"])
            if fn.__module__ == module.__name__ and is_job and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = registry()
    parser = argparse.ArgumentParser(prog="python -m caskmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder holding invoice_lines, line_deliveries and build_runs")
    parser.add_argument("--mart", help="folder of a stored mart")
    parser.add_argument("--out", help="store the result as a table at this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--local", type=int, metavar="CORES", help="run in a local session with this many cores")
    args = parser.parse_args(argv)
    if args.mart and "mart_dir" not in inspect.signature(known[args.job]).parameters:
        parser.error(f"{args.job} does not use a stored mart")
    spark = local_session(args.local) if args.local else SparkSession.builder.getOrCreate()
    result = known[args.job](spark, args.data_dir, **({"mart_dir": args.mart} if args.mart else {}))
    if args.out:
        commit = tables.write_table(result, args.out)
        print(f"{args.job}: {commit.rows} rows stored at {args.out} (version {commit.version})")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
