"""Run one batch job from the command line.

    spark-submit --py-files clickstrand.zip clickstrand/cli.py hot_items /data/clickstream
    python -m clickstrand word_count /data/clickstream --show 20 --master "local[8]"

The job reads the tables of the data folder, writes its outputs below
``--out`` (default: a fresh folder below ``spark.checkpoint.dir``) and prints
the row count and optionally the first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickstrand.plans import activity, behavior, products, shoppers, text, topic, trades
from clickstrand.session import build_session

_MODULES = (behavior, shoppers, activity, trades, text, products, topic)


def jobs() -> dict:
    """Batch jobs by name: every public function of the plan modules taking
    ``(spark, data_dir, out_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:3] == ["spark", "data_dir", "out_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="clickstrand", description="Run a clickstrand batch job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder with one Parquet dataset per input table")
    parser.add_argument("--out", default=None, help="folder the job writes below")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(f"clickstrand-{args.job}", master=args.master)
    result = available[args.job](spark, args.data_dir, args.out)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
