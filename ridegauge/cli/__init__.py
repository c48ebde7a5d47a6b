"""Entry point for the ``ridegauge`` CLI."""

import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ridegauge.cli.arguments import build_parser
from ridegauge.queries.catalog import get_all_queries, get_query_parameters
from ridegauge.session import build_session
from ridegauge.storage.scratch import disposable_scratch


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ridegauge").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
    elif options.command == "describe":
        query = get_all_queries()[options.name]
        print(inspect.getdoc(query))
        for name, parameter in get_query_parameters(query).items():
            print(f"  --set {name}=... (by default {parameter.default})")
    else:
        _run_command(build_session(options.master), options)


def _run_command(spark: SparkSession, options: Namespace) -> None:
    with disposable_scratch(spark):
        try:
            result = options.run(spark, options)
        except FileNotFoundError as exc:
            raise SystemExit(f"ridegauge: {exc}") from None
        if result is not None:
            result.show(options.show, truncate=60)
