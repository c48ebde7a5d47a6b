"""Run one corpus query over a folder of Parquet tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from ridegauge.llm import queries
from ridegauge.session import build_session
from ridegauge.storage.scratch import disposable_scratch

COMMANDS = (
    queries.repeated_substrings,
    queries.repeated_lines,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.nearest_embeddings,
    queries.document_languages,
    queries.document_toxicity,
    queries.source_mix,
    queries.token_digests,
)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="python -m ridegauge.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data",
            help="the folder with documents.parquet, labels.parquet or embeddings.parquet",
        )
        subparser.add_argument(
            "output", help="where to write the result; it must not exist yet"
        )
        subparser.set_defaults(query=query)
    return parser.parse_args(argv)


def main() -> None:
    args = parse_arguments()
    with build_session() as spark, disposable_scratch(spark):
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
