"""Run one corpus operator with its production settings and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from glyphmill.llm import queries

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m glyphmill.llm", description=__doc__
    )
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("corpus", help="a folder with the corpus tables")
    parser.add_argument(
        "output",
        help="the folder for the new table 'result', and for token files or archives",
    )
    args = parser.parse_args()
    query = QUERIES[args.name]
    query_kwargs = (
        {"output": args.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    with SparkSession.builder.appName(args.name).config(
        "spark.ui.enabled", "false"
    ).getOrCreate() as spark:
        query(spark, args.corpus, **query_kwargs).write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
