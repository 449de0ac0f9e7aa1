"""Command-line interface. Each function in ``commands.COMMANDS`` is a subcommand whose parameters are its arguments."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from quillprint.commands import COMMANDS
from quillprint.session import build_session

_HELP = {
    "dump": "folder of raw JSON-lines dump files",
    "reviews": "numbered reviews: a folder of ingested JSON lines, or a location ending in .parquet",
    "edits": "Parquet table of review edits",
    "inbox": "folder that Parquet files arrive in",
    "lexicon": "Parquet table of word, polarity, subjectivity and intensity",
    "stop_words": "Parquet table of word and list_name",
    "table": "location of a stored table",
    "columns": "column declarations, such as 'id bigint NOT NULL, color string'",
    "key": "the key columns, separated by commas",
    "paths_file": "JSON object whose list 'jsonpaths' has one path per column",
    "name": "name in the catalog",
    "model": "folder of a saved text model",
    "output": "where to write; earlier output there is replaced",
    "interval": "time between batches, such as '1 minute'; without it, work off what has arrived and stop",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        "quillprint", description="Identify the authors of product reviews."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result, if any."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    result = command(build_session(f"quillprint {command.__name__}"), **arguments)
    if result is not None:
        print(result)


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add the command's parameters to the parser: required ones as positional arguments, the rest as options."""
    parser.set_defaults(command=command)
    _spark, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        help_text = _HELP.get(parameter.name)
        if default is parameter.empty:
            parser.add_argument(parameter.name, help=help_text)
        elif default is False:
            parser.add_argument(option, action="store_true", help=help_text)
        elif default is None:
            parser.add_argument(option, help=help_text)
        else:
            parser.add_argument(
                option, type=type(default), default=default, help=f"default: {default}"
            )
