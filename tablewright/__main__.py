"""Run one job from the command line.

    python -m tablewright salaries.salary_yoy /data/tables --show 20
    python -m tablewright apps.below_category_mean /data/tables --set category=GAME
    python -m tablewright prices.price_audit /data/tables --out /shared/out/price_log

The job is a function ``<module>.<function>`` of :mod:`tablewright.plans` taking
``(spark, data_dir)``. Its result is written as Parquet to ``--out`` (a new folder)
or, with ``--show``, its first rows are printed. The session is the one the
environment configures (``spark-submit`` settings or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession


def resolve(name: str):
    """The plan function named ``module.function``."""
    module_name, _, function_name = name.partition(".")
    if not function_name:
        raise SystemExit(f"job must be <module>.<function>, got {name!r}")
    module = importlib.import_module(f"tablewright.plans.{module_name}")
    job = getattr(module, function_name, None)
    if not callable(job):
        raise SystemExit(f"no job {function_name!r} in tablewright.plans.{module_name}")
    return job


def arguments(job, settings: list[str]) -> dict:
    """``NAME=VALUE`` settings as keyword arguments, read as the type of each parameter's default."""
    defaults = {p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]}
    found = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in defaults:
            raise SystemExit(f"{job.__name__} has no argument {name!r}; it has {', '.join(defaults) or 'none'}")
        kind = type(defaults[name])
        if kind not in (str, int, float):
            raise SystemExit(f"{name!r} can't be given on the command line")
        found[name] = kind(value)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablewright", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in tablewright.plans, e.g. salaries.salary_yoy")
    parser.add_argument("data_dir", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a report argument, e.g. --set category=GAME"
    )
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tablewright {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **arguments(job, args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
