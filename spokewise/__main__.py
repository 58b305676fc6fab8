"""Run one job from the command line and write its result as Parquet.

    python -m spokewise --list
    python -m spokewise monthly_ride_summary /data/raw /data/out/monthly --master local[8]

DATA_DIR holds the raw tables (NAME.parquet each); the result goes to
OUTPUT, a new folder.  Jobs that keep tables of their own (streams, the
incremental load, the refresh) continue those in the folder given as --state;
without it they start afresh below the session's spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from spokewise import queries
from spokewise.session import build_session


def jobs() -> dict[str, object]:
    """Every public function of ``spokewise.queries`` taking (spark, data_dir), and a state_dir if it keeps state."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m spokewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--state", default=None, help="folder in which the job keeps its tables between runs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    kept = {"state_dir": args.state} if args.state else {}
    if kept and "state_dir" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} keeps no state")
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = available[args.job](spark, args.data_dir, **kept)
    result.write.parquet(args.output)
    print(f"{args.job}: wrote {spark.read.parquet(args.output).count()} rows to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
