"""Command-line runner: ``python -m refinery <job> <base_dir> [--output PATH] [--master URL]``.

Runs one job of ``refinery.plans`` over a folder of input tables and either
shows the first rows or writes the whole result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from refinery.plans import api, history, landing_files, listings, pipeline, refresh, reports
from refinery.session import build_session

MODULES = (pipeline, refresh, listings, history, api, landing_files, reports)


def jobs() -> dict:
    """Every public function of the plan modules taking ``(spark, base_dir)``."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m refinery", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, such as local[8]; default from the environment")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"refinery-{args.job}")
    result = available[args.job](spark, args.base_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
