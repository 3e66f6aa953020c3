"""Apply one operator to a corpus folder: `python -m flowsieve.llm <query> --data <folder>`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flowsieve.errors import FlowsieveError
from flowsieve.llm import queries
from flowsieve.runtime import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its result as Parquet, or show its first rows."""
    parser = argparse.ArgumentParser(
        "python -m flowsieve.llm", description=queries.__doc__
    )
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", help="new folder for the result")
    args = parser.parse_args(argv)
    try:
        result_df = QUERIES[args.name](
            SparkSession.getActiveSession() or build_session(), args.data
        )
    except FlowsieveError as error:
        parser.exit(1, f"{error}\n")
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
