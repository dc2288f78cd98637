"""Run one job from the command line.

    python -m tidemark status_report /warehouse/monitor --as_of "2024-12-20 12:00:00"
    python -m tidemark profile_tables /warehouse/monitor --out /warehouse/monitor/out/profiles

Without --out the first rows are shown; with it the result is written as Parquet to a new
folder (an existing folder is refused, never replaced).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tidemark import jobs


def available() -> dict:
    return {
        name: fn for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def main(argv=None) -> int:
    registry = available()
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding the monitor's <name>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args, extra = parser.parse_known_args(argv)
    signature = inspect.signature(registry[args.job]).parameters
    params = {}
    for key, value in zip(extra[0::2], extra[1::2]):
        name = key.lstrip("-")
        if name not in signature:
            parser.error(f"{args.job} takes no parameter {name}")
        default = signature[name].default
        params[name] = type(default)(value) if isinstance(default, (int, float)) else value
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
