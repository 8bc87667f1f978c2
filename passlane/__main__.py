"""Run one job from the command line and write its result as Parquet.

    python -m passlane <job> <tables_dir> <output_dir> [--master local[8]]
    python -m passlane --list

Jobs are the functions of ``passlane.plans`` and ``passlane.streaming``
that take ``(spark, tables_dir)``; the output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from passlane.plans import catalogue, gold, graph, ingestion, refresh, silver
from passlane.streaming import deliveries

MODULES = (silver, gold, catalogue, graph, ingestion, refresh, deliveries)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns = str(inspect.signature(fn).return_annotation)
            if fn.__module__ == module.__name__ and names[:2] == ["spark", "tables_dir"] \
                    and optional and returns == "DataFrame" and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m passlane", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir or not args.output_dir:
        parser.error("give a job from --list, a tables folder and a new output folder")
    from passlane.session import build_session

    spark = build_session(args.master)
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
