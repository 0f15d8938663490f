"""Run one job from the command line.

    python -m contrail flights.avg_delay_by_weekday /data/tables --show 20
    python -m contrail cascades.cascading_delays /data/tables --out /data/results/cascades

The job is ``<module>.<function>`` of ``contrail.plans``; it reads ``<data_dir>/<table>.parquet``.
With ``--out`` the result is written as Parquet, otherwise the first rows are printed. A
``--master`` other than the default runs on that cluster; set ``spark.checkpoint.dir`` there.
"""

from __future__ import annotations

import argparse
import importlib

from contrail.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m contrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under contrail.plans, e.g. flights.avg_delay_by_weekday")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--cores", default="*", help="local cores when no cluster master is configured")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"contrail.plans.{module_name}"), function_name)
    spark = local_session("contrail-cli", cores=args.cores)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
