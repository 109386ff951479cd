"""Run one job over a folder of tables.

    python -m postflow JOB FOLDER [--checkpoint-dir DIR] [--out PATH] [--show N]
    python -m postflow --list
    spark-submit --py-files postflow.zip postflow/__main__.py JOB FOLDER ...

Jobs are the functions of ``postflow.plans`` that take ``(spark, folder)``.
With ``--out`` the result is written as Parquet; otherwise the first rows are
printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from postflow.plans import corpus, exports, feed, holdout, model, results, status, streams

MODULES = (corpus, exports, feed, holdout, model, results, status, streams)

# Building blocks shared by the jobs (a stream source, intermediate tables).
BUILDING_BLOCKS = {"feed_stream", "scored_feed", "scored_heldout", "training_vocabulary"}


def jobs() -> dict:
    """Every public plan function of (spark, folder) that returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__ or name in BUILDING_BLOCKS:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and not extra_required and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postflow", description="Run a postflow job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--checkpoint-dir", help="shared folder for sinks and checkpoints (sets spark.checkpoint.dir)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error("give a job from --list and a folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"postflow {args.job}").getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
