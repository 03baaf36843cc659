"""Command line: run one job over an extract folder and print or write its result.

    python -m lendwise list
    python -m lendwise yearly_trend_report /data/extracts/2025-09-05
    python -m lendwise full_warehouse_load /data/extracts/2025-09-05 --root /data/warehouse
    python -m lendwise risk_by_state_report /data/extracts --output /data/out/states --format csv
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lendwise.plans import (allocation, change_load, default_model, dump_jobs, dumped_book, early_warning, forecasts,
                            headlines, integrity, limited_allocation, loan_history, loan_timeline, portfolio,
                            reconciliation, risk_reports, source_summaries, views, warehouse_jobs)
from lendwise.streaming import intake, payment_state

JOB_MODULES = (risk_reports, headlines, portfolio, source_summaries, views, integrity, dump_jobs, default_model,
               warehouse_jobs, allocation, loan_history, change_load, dumped_book, reconciliation, early_warning,
               limited_allocation, loan_timeline, forecasts, intake, payment_state)


def jobs() -> dict[str, object]:
    """Every public job of the form ``job(spark, folder, ...) -> DataFrame``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lendwise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder of the source extracts")
    parser.add_argument("--root", help="warehouse or output folder for jobs that write tables")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error("give a job name from 'list' and the extract folder")

    from lendwise.session import build_session

    spark = build_session()
    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    for name in ("root", "output_root"):
        if name in params and args.root:
            kwargs[name] = args.root
    result = fn(spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
