"""Run one named job over a data folder from the command line.

    python -m lodestar JOB FOLDER [--set NAME=VALUE ...] [--output PATH] [--format parquet|csv|json] [--show N]

JOB is the name of a function in ``lodestar.jobs.places``,
``lodestar.jobs.indicators``, ``lodestar.jobs.markets`` or ``lodestar.jobs.streams``; FOLDER holds the
stored tables.  --set gives a parameter of the job, such as the folder or database it
stores its tables in, the stages to skip or its fill values; lists and numbers are
written as JSON.  The result is written to --output (an existing output is replaced only with
--replace) or shown.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging

from pyspark.sql import SparkSession

from lodestar.jobs import indicators, markets, places, streams


def find_job(name: str):
    for module in (places, indicators, markets, streams):
        fn = getattr(module, name, None)
        if callable(fn) and inspect.isfunction(fn) and not name.startswith("_") \
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
            return fn
    raise SystemExit(f"unknown job: {name}")


def parameter(text: str) -> tuple[str, object]:
    """``name=value``, the value read as JSON where it is JSON and as text otherwise."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lodestar", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--set", action="append", type=parameter, default=[], metavar="NAME=VALUE")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--replace", action="store_true", help="replace an existing output")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"lodestar-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.folder, **dict(args.set))
    if args.output:
        writer = result.write.mode("overwrite" if args.replace else "errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
