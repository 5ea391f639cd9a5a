"""Run one job over a dataset folder and store its result as Parquet.

    python -m cartwheel JOB TABLES_DIR OUT_DIR [--master URL] [--conf KEY=VALUE ...]
    python -m cartwheel --list

JOB is a function name from ``cartwheel.plans`` (e.g. ``visitor_funnel``,
``event_root_categories_asof``, ``als_holdout_evaluation``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cartwheel.plans import activity, catalog, feed, profile, ratings, recommender, taxonomy
from cartwheel.session import build_session

_MODULES = (activity, catalog, taxonomy, ratings, recommender, feed, profile)


def jobs() -> dict[str, object]:
    """Every public job: functions of (spark, tables_dir) defined in the plans."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cartwheel", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            first_paragraph = (fn.__doc__ or "").strip().split("\n\n")[0]
            print(f"{name:38s} {' '.join(first_paragraph.split())}")
        return 0
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("JOB, TABLES_DIR and OUT_DIR are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"cartwheel-{args.job}", conf)
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
