"""Run one named query over a dataset folder and write its rows.

    python -m textcite.cli word_count /data/tables /data/out/word_count
    spark-submit --py-files textcite.zip textcite/cli.py top_cited /data/tables /data/out/top --format csv

The output folder must not exist.  ``--show`` prints the first rows instead
of writing.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from textcite import queries


def available() -> dict:
    """Every public (spark, folder) query of ``textcite.queries``."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    choices = available()
    parser = argparse.ArgumentParser(description="Run a named text or citation query.")
    parser.add_argument("query", choices=sorted(choices))
    parser.add_argument("folder", help="folder holding the Parquet tables")
    parser.add_argument("out", nargs="?", help="output folder (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    result = choices[args.query](spark, args.folder)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
        return
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)


if __name__ == "__main__":
    main()
