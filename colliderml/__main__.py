"""Run one job or report from the command line and print or write its result.

    python -m colliderml colliderml.plans.workflow:run_workflow /data/collider
    python -m colliderml colliderml.plans.score_reports:score_exact_auc /data/collider --out /data/reports/auc

The first argument names a function of (spark, data_dir) as ``module:function``;
``data_dir`` holds the input tables as ``<name>.parquet``. With ``--out`` the
result is written as Parquet (the target must not exist), otherwise it is shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m colliderml", description=__doc__.splitlines()[0])
    parser.add_argument("function", help="module:function taking (spark, data_dir)")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=50, help="rows to show when not writing")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.function.partition(":")
    fn = getattr(importlib.import_module(module_name), func_name)
    spark = SparkSession.builder.appName(f"colliderml {func_name}").getOrCreate()
    result = fn(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
