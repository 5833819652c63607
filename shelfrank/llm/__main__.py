"""``python -m shelfrank.llm``: run one corpus query and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from shelfrank.llm.queries import QUERIES
from shelfrank.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m shelfrank.llm", description="Run one corpus query."
    )
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and embeddings",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
