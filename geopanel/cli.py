"""Run a query or job by name, print the first rows and optionally write the full result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from geopanel.catalog import discover_queries
from geopanel.session import build_session
from geopanel.sources.day_headers import DayHeaders
from geopanel.sources.schemas import SERIES_FEEDS
from geopanel.sources.tables import TABLE_NAMES, Inputs, Sources
from geopanel.storage import child_path, write_table


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    queries: Mapping[str, Callable] | None = None,
) -> None:
    """Run the CLI for ``python -m geopanel`` and ``spark-submit``, using the catalog by default."""
    queries = queries or discover_queries()
    args = _build_parser(queries).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("geopanel").setLevel(logging.INFO)

    query = queries[args.query]
    query_params = inspect.signature(query).parameters
    options = {
        name: value for name, value in vars(args).items() if name in query_params
    }
    spark = spark or build_session(dict(args.conf))
    result = query(spark, _inputs(args), **options)
    if args.output:
        result = write_table(result, child_path(args.output, f"{args.query}.parquet"))
    result.show(args.show)


def _inputs(args: argparse.Namespace) -> Inputs:
    if "table" not in args:
        return args.input
    return Sources(
        args.input or dict(args.table),
        dict(args.day_headers),
        args.multi_line,
        args.keep_empty_text,
    )


def _build_parser(queries: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="geopanel", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_input_options(subparser, query)
        _add_common_options(subparser)
        _add_query_options(subparser, query)
    return parser


def _add_input_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    """Add ``--input``, plus the ``Sources`` options if the query has an ``inputs`` parameter."""
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--input", help="folder that holds the tables, each under its name"
    )
    if "inputs" not in inspect.signature(query).parameters:
        return
    input_group.add_argument(
        "--table",
        action="append",
        type=partial(_parse_key_value, names=TABLE_NAMES),
        metavar="NAME=PATH",
        help="where one table lies; repeat it for each table that the query reads",
    )
    parser.add_argument(
        "--day-headers",
        action="append",
        default=[],
        type=_parse_day_headers,
        metavar="FEED=MARKER:FORMAT",
        help="how one feed spells its days, as in deaths=20:%%Y-%%m-%%d; may be repeated",
    )
    parser.add_argument(
        "--multi-line", action="store_true", help="CSV fields hold line breaks"
    )
    parser.add_argument(
        "--keep-empty-text", action="store_true", help='in CSV, "" is not null'
    )


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="folder for the result and all else that is stored"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )


def _add_query_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    """Add an option for each parameter after the session and inputs, typed by its annotation."""
    for name, parameter in list(inspect.signature(query).parameters.items())[2:]:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "output":
            continue
        if isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
            continue
        value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        parser.add_argument(
            flag,
            type={date: date.fromisoformat, datetime: _parse_timestamp}.get(
                value_type, value_type
            ),
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            required=default is parameter.empty,
            default=default,
            help=None if default is parameter.empty else "(%(default)s)",
        )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str, names: Sequence[str] = ()) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"{text} gives no value after an equals sign")
    if names and name not in names:
        raise argparse.ArgumentTypeError(f"{name} is none of {', '.join(names)}")
    return name, value


def _parse_day_headers(text: str) -> tuple[str, DayHeaders]:
    feed, header_spec = _parse_key_value(text, SERIES_FEEDS)
    marker, _, date_format = header_spec.partition(":")
    if not date_format:
        raise argparse.ArgumentTypeError(f"{text} gives no date format after a colon")
    return feed, DayHeaders(marker, date_format)
