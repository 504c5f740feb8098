"""Run one job over a folder of tables and print or store its result.

    python -m bidscope <job> <tables folder> [--rows N] [--output FOLDER]
        [--table NAME=PATH ...] [--set NAME=VALUE ...]
    python -m bidscope --list

``--set`` gives one of the job's own arguments, such as the day and the store:

    python -m bidscope daily_profiles /data/tables --set day=2026-06-07 --set store_root=/data/profiles

``--table`` names a table that lies outside the folder, as Parquet or as lines of text:

    python -m bidscope media_report /data/tables --table bid_log=/logs/2026-06-07 --table app_catalog_lines=text:/data/apps.txt
"""

from __future__ import annotations

import argparse
import inspect

from bidscope.plans import approx, clicks, geo, identity, ingest, lookups, nightly, planning, profiles, reports, streams
from bidscope.session import build_session
from bidscope.sources.tables import TableFolder

_MODULES = (reports, ingest, lookups, geo, profiles, identity, streams, approx, clicks, planning, nightly)


def jobs() -> dict:
    """Every public job function of the plans, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bidscope")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--output", help="a new folder for the result as Parquet, instead of printing it")
    parser.add_argument("--table", action="append", default=[], metavar="NAME=PATH", dest="elsewhere")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(arguments)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables:
        parser.error(f"unknown job or missing tables folder; one of: {', '.join(sorted(available))}")
    settings = dict(setting.partition("=")[::2] for setting in args.settings)
    unknown = settings.keys() - list(inspect.signature(available[args.job]).parameters)[2:]
    if unknown:
        parser.error(f"{args.job} has no argument {', '.join(sorted(unknown))}")

    tables = TableFolder(args.tables, dict(place.partition("=")[::2] for place in args.elsewhere))
    result = available[args.job](build_session(), tables, **settings)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
