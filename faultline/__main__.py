"""Command line: run the daily jobs with spark-submit or `python -m faultline`.

    python -m faultline refresh EXPORT_DIR WAREHOUSE_DIR [--database NAME]
        Load the seven tables, publish the views and write the dashboard datasets.
    python -m faultline report NAME EXPORT_DIR OUTPUT_DIR
        Write one report (any job in faultline.jobs, e.g. vw_sla_compliance) as Parquet.
        --page 2 chooses a page of dashboard_page, and --select London --select Wales the
        regions, teams or customer types of a report that has a slicer.
    python -m faultline stream NAME EXPORT_DIR [--every "1 minute"]
        Bring an incremental view (e.g. sla_compliance_stream) up to date, or keep it current.
    python -m faultline list
        List the reports.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from faultline import jobs
from faultline.plans import refresh
from faultline.sources.warehouse import Warehouse


def reports() -> dict[str, object]:
    """Every public job that runs from (spark, export_dir) alone."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] == ["spark", "export_dir"] and all(
            p.default is not p.empty for p in params[2:]
        ):
            found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="faultline", description="Telecom service-operations reporting on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    p_refresh = commands.add_parser("refresh", help="load the warehouse, publish views, write datasets")
    p_refresh.add_argument("export_dir")
    p_refresh.add_argument("warehouse_dir")
    p_refresh.add_argument("--database", default="faultline")
    p_report = commands.add_parser("report", help="write one report as Parquet")
    p_report.add_argument("name")
    p_report.add_argument("export_dir")
    p_report.add_argument("output_dir")
    p_report.add_argument("--page", type=int, choices=(1, 2, 3))
    p_report.add_argument("--select", action="append", metavar="VALUE", help="slicer value; repeat for several")
    p_stream = commands.add_parser("stream", help="run an incremental view")
    p_stream.add_argument("name", choices=sorted(jobs.STREAMED_VIEWS))
    p_stream.add_argument("export_dir")
    p_stream.add_argument("--every", default=None, help="keep running, one micro-batch per interval")
    commands.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(reports()):
            print(name)
        return 0
    spark = spark or SparkSession.builder.appName(f"faultline {args.command}").getOrCreate()
    if args.command == "refresh":
        warehouse = Warehouse(spark, args.warehouse_dir, database=args.database)
        refresh.reporting_refresh(warehouse, refresh.source_tables(spark, args.export_dir)).show(30, truncate=False)
    elif args.command == "report":
        available = reports()
        if args.name not in available:
            parser.error(f"unknown report {args.name}; see `faultline list`")
        job = available[args.name]
        accepted = inspect.signature(job).parameters
        slicer = next((p for p in ("selection", "regions", "teams", "customer_types") if p in accepted), "selection")
        options = {k: v for k, v in (("page", args.page), (slicer, args.select)) if v is not None}
        if unknown := options.keys() - accepted.keys():
            parser.error(f"report {args.name} has no {' or '.join(sorted(unknown))}")
        job(spark, args.export_dir, **options).write.mode("errorifexists").parquet(args.output_dir)
    elif args.command == "stream":
        inc = jobs.incremental_view(spark, args.export_dir, args.name)
        _, fact, _ = jobs.STREAMED_VIEWS[args.name]
        source = jobs.fact_stream(spark, jobs.table_path(args.export_dir, fact), fact)
        query = inc.start(source, processing_time=args.every) if args.every else inc.start(source)
        query.awaitTermination()
        inc.result(spark).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
