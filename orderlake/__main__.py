"""Run one job from the command line and write its result.

    python -m orderlake plans.kpis:kpi_orders_by_country /data/raw /data/out/orders_by_country
    python -m orderlake plans.pipeline:etl_end_to_end_job /data/raw /data/out/load_counts --format json

The job is named as ``module:function`` below the ``orderlake`` package; it
is called as ``function(spark, source_dir)`` and its DataFrame is written to
the output location (Parquet by default), or shown when no output is given.
"""

from __future__ import annotations

import argparse
import importlib

from orderlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m orderlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module:function below the orderlake package, e.g. plans.kpis:kpi_orders_by_country")
    parser.add_argument("source_dir", help="folder (any Hadoop URI) holding raw_orders, raw_customers, raw_products")
    parser.add_argument("output", nargs="?", help="where to write the result; shown on the console when omitted")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"orderlake.{module_name}"), func_name)
    spark = build_session(args.master, app_name=f"orderlake {args.job}")
    result = job(spark, args.source_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
