"""Run one job from the command line.

    python -m shoplens analytics.top_categories_purchased /data/shop --show 20
    python -m shoplens models.train_purchase_model /data/shop --out /data/reports/training
    python -m shoplens analytics.cart_abandonment_by_brand export.csv --set category=tablets --set min_carts=20
    python -m shoplens models.score_users /data/shop --set requests=upload.csv

The job is ``<module>.<function>`` of ``shoplens.jobs``; ``BASE_DIR`` holds the tables; jobs
over shop events also take a CSV export. ``--set`` gives a job's own parameters.
With ``--out`` the result is written as Parquet (the folder must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from shoplens.session import build_session
from shoplens.sinks import write_parquet


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, then show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function of shoplens.jobs, e.g. analytics.event_funnel")
    parser.add_argument("base_dir", help="folder holding shop_events, event_lines, cart_requests, held_out_purchases")
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--out", default=None, help="write the result here as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"shoplens.jobs.{module_name}"), function_name)
    settings, known = {}, inspect.signature(job).parameters
    for name, _, value in (pair.partition("=") for pair in args.set):
        if name not in known:
            parser.error(f"{args.job} has no parameter {name!r}")
        settings[name] = int(value) if str(known[name].annotation).startswith("int") else value
    spark = build_session(args.master)
    result = job(spark, args.base_dir, **settings)
    if args.out:
        write_parquet(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
