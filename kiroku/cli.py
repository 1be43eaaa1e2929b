"""Run a job from the command line (for example with ``spark-submit``).

    python -m kiroku JOB TABLES --output PATH [--format parquet] [--set NAME=VALUE ...]

JOB is a job of ``kiroku.plans`` (for example ``load_shipment_lines``),
TABLES the folder holding ``<table>.parquet``.  ``--set`` passes keyword
arguments such as output paths (``target=...``, ``out=...``); a value is
converted to the type of the argument's default.  The job's result is written
to ``--output`` (or shown when no output is given).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from kiroku.plans import crosswalks, delivery, dumps, extracts, ledger, manifest, masters, workbooks

MODULES = (extracts, dumps, ledger, crosswalks, masters, delivery, workbooks, manifest)


def jobs() -> dict:
    """Every public function of the plan modules taking (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _convert(fn, name: str, value: str):
    default = inspect.signature(fn).parameters[name].default
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    return value


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="kiroku", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; one of: {', '.join(sorted(available))}")
    fn = available[args.job]
    kwargs = {}
    for item in args.set:
        name, _, value = item.partition("=")
        if name not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no argument {name!r}")
        kwargs[name] = _convert(fn, name, value)
    spark = SparkSession.builder.appName(f"kiroku-{args.job}").getOrCreate()
    result = fn(spark, args.tables, **kwargs)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
