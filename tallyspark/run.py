"""Run one job over a folder of tables and write its result.

    spark-submit tallyspark/run.py lodging.top_reviewers s3a://bucket/tables s3a://bucket/out/top_reviewers
    python -m tallyspark.run wholesale.orders_per_office /data/tables /data/out/orders_per_office --format json

``MODULE.JOB`` names a function of ``tallyspark.jobs.MODULE`` taking ``(spark, root)``;
``root`` holds one Parquet dataset per table.  The result is written to ``out``
(Parquet by default).  Jobs that write tables of their own (bulk changes,
procedures, streams) put them below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Sequence

from tallyspark.session import build_session


def resolve(name: str):
    """The job function named ``MODULE.JOB``."""
    module, _, job = name.partition(".")
    if not module or not job:
        raise SystemExit(f"expected MODULE.JOB, got {name!r}")
    fn = getattr(importlib.import_module(f"tallyspark.jobs.{module}"), job, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"no job {job!r} in tallyspark.jobs.{module}")
    return fn


def main(argv: Sequence[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="tallyspark.run", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="MODULE.JOB, e.g. lodging.top_reviewers")
    parser.add_argument("root", help="folder holding <table>.parquet datasets")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (overwrite, append, ...)")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = build_session(app=f"tallyspark {args.job}")
    fn(spark, args.root).write.mode(args.mode).format(args.format).save(args.out)
    return args.out


if __name__ == "__main__":
    main()
