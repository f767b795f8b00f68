"""Command-line interface for the corpus queries."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pagetide.llm import queries
from pagetide.runtime import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in `argv` (default: the process arguments) and write it to Parquet."""
    parser = ArgumentParser("pagetide.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("data_dir", help="the folder of the tables")
            subparser.add_argument("output", help="a new Parquet folder")
            for param in list(inspect.signature(query).parameters.values())[2:]:
                flag = f"--{param.name.replace('_', '-')}"
                arg_type = type(param.default or "")
                subparser.add_argument(flag, type=arg_type, default=param.default)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    query(get_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
