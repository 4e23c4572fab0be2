"""Run one analysis over a folder of stored Parquet tables and write its result.

    python -m larkspur <analysis> <tables_dir> <output_dir> [--master URL] [--cluster]
    python -m larkspur --list

The result is written as Parquet to ``output_dir``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from larkspur.plans import bank, blogs, call_log, calls, candy, customers, devices, incidents, network, stays, storage, users

PREFIXES = ("bank_", "fire_", "blog_", "candy_", "device_", "call_", "user_")


def analyses() -> dict[str, Callable]:
    """Every analysis that reads a folder of stored tables, by name."""
    found = {}
    for module in (bank, customers, stays, storage, incidents, call_log, blogs, candy, devices, calls, network, users):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if name.startswith(PREFIXES) and fn.__module__ == module.__name__ and \
                    params == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m larkspur", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master URL (default: from the environment)")
    parser.add_argument("--cluster", action="store_true", help="apply the cluster partition sizing")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    known = analyses()
    if args.list:
        print("\n".join(known))
        return 0
    if not (args.analysis and args.tables_dir and args.output_dir):
        parser.error("analysis, tables_dir and output_dir are required")
    if args.analysis not in known:
        parser.error(f"unknown analysis {args.analysis!r}; see --list")
    from larkspur.session import build_session

    spark = build_session(master=args.master, cluster=args.cluster)
    known[args.analysis](spark, args.tables_dir).write.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
