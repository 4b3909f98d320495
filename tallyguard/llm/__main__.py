"""Apply a corpus operator to a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tallyguard.llm import queries
from tallyguard.session import build_session

QUERIES = (
    queries.secret_spans,
    queries.url_verdicts,
    queries.quality_scores,
    queries.voted_quality,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.stored_token_ids,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyguard.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
        if query is queries.stored_token_ids:
            subparser.add_argument("--folder", help="a new folder for the token files")
        subparser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    query(build_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
