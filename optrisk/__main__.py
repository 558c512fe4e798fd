"""Command line: ``python -m optrisk daily-run DATA OUT`` or ``python -m optrisk job NAME DATA OUT``.

``daily-run`` runs the whole market from the raw tables in ``DATA`` and
writes the scored contracts, daily volume, CSV export and the contracts
with their latest volume reading under ``OUT``. ``job`` runs one job, study
or delivery report and writes its result as Parquet to ``OUT``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from optrisk.plans import daily_run, jobs, quality_jobs, study_jobs
from optrisk.session import build_session
from optrisk.sources.tables import read_bars, read_grid, read_raw_volume


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that takes ``(spark, data_dir)``, by name."""
    return {
        name: fn
        for module in (jobs, quality_jobs, study_jobs)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_")
    }


def job_names() -> list[str]:
    return sorted(all_jobs())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="optrisk", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master, for example local[8]; the cluster's by default")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily-run", help="score the whole market and write every output")
    run.add_argument("data", help="folder holding daily_bars, chain_cells and option_volume")
    run.add_argument("out", help="folder for the outputs; replaced on every run")
    one = sub.add_parser("job", help="run one job and write its result as Parquet")
    one.add_argument("name", choices=job_names())
    one.add_argument("data")
    one.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "daily-run":
        result = daily_run.run_daily_risk(
            spark,
            bars=read_bars(spark, args.data),
            grid=read_grid(spark, args.data),
            raw_volume=read_raw_volume(spark, args.data),
            out_dir=args.out,
        )
        result.write.mode("overwrite").parquet(f"{args.out}/contracts_with_volume")
    else:
        all_jobs()[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
