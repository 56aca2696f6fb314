"""Run one homestat job from the command line.

    python -m homestat list
    python -m homestat county_price_stats /data/landed --as-of 2027-01-10 --show 20
    python -m homestat sold_cleaning /data/landed --out /data/out/sold_cleaned --format parquet

Without ``--out`` the first rows are printed; with it the whole result is written.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from homestat.plans import dynamics, features, ingest, market, matching, quality, rates, refresh, relisting, sales, status_log
from homestat.session import build_session


def jobs() -> dict:
    """Every job function taking ``(spark, base_dir)`` plus optional settings, by name."""
    found = {}
    for module in (ingest, quality, market, dynamics, features, rates, refresh, relisting, sales, status_log, matching):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "base_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m homestat", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("base_dir", nargs="?", help="folder of the landed tables")
    parser.add_argument("--as-of", dest="as_of", help="run date YYYY-MM-DD (ingest window ends the month before)")
    parser.add_argument("--out", help="write the whole result here instead of printing")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)

    known = jobs()
    if args.job == "list":
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in known or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir; try 'list'")
    fn = known[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    spark = build_session(args.master) if args.master else build_session(master=None)
    df = fn(spark, args.base_dir, **kwargs)
    if args.out:
        writer = df.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
