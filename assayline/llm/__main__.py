"""Run a corpus query from the command line: ``python -m assayline.llm QUERY INPUT OUTPUT``."""

import argparse
from collections.abc import Sequence

from assayline.llm import queries
from assayline.session import build_session

_QUERIES = (
    queries.katz_scores,
    queries.shard_assignment,
    queries.benchmark_contamination,
    queries.packed_sequences,
    queries.most_similar_documents,
    queries.toxicity_scores,
    queries.deduplicated_lines,
    queries.near_duplicate_classes,
    queries.deduplicated_passages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="assayline.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("input", help="the folder with documents.parquet")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"assayline {args.query.__name__}")
    args.query(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
