"""Command line: run one job over a folder of raw tables and print its result.

    python -m marketlake <job> <raw folder> [--rows N] [--cores 8]
    python -m marketlake --list

Jobs are the `run_<job>` functions of the batch, quality, report, change-feed, file and
analytics modules. The session is created with `--cores` local threads unless one is already running.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ("marketplace", "quality", "reports", "changes", "files", "analytics", "insights")


def jobs() -> dict:
    found = {}
    for mod_name in MODULES:
        mod = importlib.import_module(f"marketlake.plans.{mod_name}")
        for attr in dir(mod):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(mod, attr)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marketlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    from pyspark.sql import SparkSession

    from marketlake.session import local_session

    spark = SparkSession.getActiveSession() or local_session(cores=args.cores, shuffle_partitions=args.cores)
    available[args.job](spark, args.folder).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
