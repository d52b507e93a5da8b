"""Run one job over an archive folder and print or store its rows.

    python -m pitwall <job> <folder> [--format csv] [--out PATH] [--limit N] [--master URL]

``<job>`` is a job name such as ``finish_features`` or ``season_finish_trend``;
``python -m pitwall --list`` prints them all.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["entries", "features", "reports", "laps", "datasets", "finish_model", "pit_model", "jobs"]


def available_jobs() -> dict:
    jobs = {}
    for name in MODULES:
        module = importlib.import_module(f"pitwall.plans.{name}")
        for attr, obj in vars(module).items():
            if callable(obj) and getattr(obj, "__wrapped__", None) and obj.__module__ == module.__name__:
                jobs[attr] = obj
    return jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="pitwall", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="file format of the tables")
    parser.add_argument("--out", help="write the rows as Parquet to this new folder instead of printing")
    parser.add_argument("--limit", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    from pitwall.session import build_session

    spark = build_session(master=args.master)
    df = jobs[args.job](spark, args.folder, fmt=args.format)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.limit, truncate=False)


if __name__ == "__main__":
    main()
