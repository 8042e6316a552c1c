"""Command line: run one job over a folder of feed tables.

    spark-submit --py-files civicpulse.zip civicpulse/__main__.py refresh_reports /data/feeds \
        --store /shared/reports
    python -m civicpulse top_ssa_lookup /data/feeds --arg day=2018-11-01 --arg ssa=33 --show 5
    python -m civicpulse requests_per_type_day /data/feeds --output /out/q1 --format parquet

``--arg name=value`` passes a job argument, read by its declared type: texts
as written, ``true``/``false`` for switches, ``none`` for an absent number.  Without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from civicpulse import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])


def _value(text: str, declared: str):
    """A job argument of its declared type; texts, plates of digits among them, stay as written."""
    kinds = {kind.strip() for kind in declared.split("|")}
    if "str" in kinds:
        return text
    if text.lower() == "none" and "None" in kinds:
        return None
    if "bool" in kinds:
        return {"true": True, "false": False}[text.lower()]
    return int(text) if "int" in kinds else float(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicpulse", description="Run a service-request job on Spark.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet feed tables")
    parser.add_argument("--store", help="report store root (shared storage)")
    parser.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE", help="job argument")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"civicpulse-{args.job}").getOrCreate()
    kwargs = dict(item.split("=", 1) for item in args.arg)
    fn = getattr(jobs, args.job)
    declared = inspect.signature(fn).parameters
    if unknown := kwargs.keys() - declared.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    kwargs = {k: _value(v, str(declared[k].annotation)) for k, v in kwargs.items()}
    if args.store:
        if "store" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no store")
        kwargs["store"] = args.store
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            from civicpulse.sources.exports import write_csv

            write_csv(result, args.output)
        else:
            getattr(writer, args.format)(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
