"""Command line: list the jobs, or run one over a folder of tables and write its result.

    python -m sprig list
    python -m sprig run rollouts.trajectory_returns /data/tables --out /data/out/returns
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["synthesis", "dialogues", "games", "rollouts", "evaluation", "corpus", "streams", "models"]


def jobs() -> dict[str, object]:
    """Every ``(spark, folder)`` job in the plan modules, named ``module.function``."""
    found = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"sprig.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "folder"] and rest_have_defaults:
                found[f"{name}.{fname}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sprig")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the input tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return

    from pyspark.sql import SparkSession

    from sprig.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = jobs()[args.job](spark, args.folder)
    result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
