"""Command-line interface: run a job or SQL against a log folder, then print or save the result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logmill.catalog import JOBS
from logmill.session import build_session, session_with_conf, get_conf_by_prefix
from logmill.sources.archive import archive_logs
from logmill.sources.home import OPTIONS_PREFIX
from logmill.sources.options import DEFAULT_TABLE_NAME
from logmill.sources.scope import ALL_FILES, Scope
from logmill.sources.table import LogTable

_SCOPE_FLAGS = {
    "dt": {"nargs": "+", "help": "days, as yyyy-MM-dd"},
    "hour": {"nargs": "+", "help": "hours of the day, as HH"},
    "app_id": {"nargs": "+", "help": "applications, named literally"},
    "app_prefix": {"help": "the beginning of the application ids"},
    "app_where": {
        "help": "a SQL condition on app_id alone; other applications are not even listed"
    },
    "path": {"nargs": "+", "help": "files, by their paths below the folder"},
    "where": {
        "help": "a SQL condition on dt, hour, app_id, path, size_bytes and modified_at"
    },
}


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form name=value")
    return name, value


# Maps job parameter types to argparse flag settings. Parameters of other types keep their defaults.
_FLAG_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": _instant},
    Sequence[str]: {"nargs": "+"},
}


def sql(
    spark: SparkSession,
    location: str,
    statements: Sequence[str] = (f"SELECT * FROM {DEFAULT_TABLE_NAME}",),
    catalog: str = "logs",
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Run SQL statements in order against a log folder and return the result of the last one."""
    table = LogTable(
        spark,
        get_conf_by_prefix(spark, OPTIONS_PREFIX),
        catalog=catalog,
        logDir=location,
    )
    return [table.sql(statement, scope) for statement in statements][-1]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logmill").setLevel(logging.INFO)
    job = args.pop("job")
    num_rows = args.pop("show")
    output_path = args.pop("save")
    options = {OPTIONS_PREFIX + name: value for name, value in args.pop("options")}
    if "scope" in inspect.signature(job).parameters:
        args["scope"] = Scope(**{name: args.pop(name) for name in _SCOPE_FLAGS})
    result = job(
        session_with_conf(build_session(f"logmill {job.__name__}"), options), **args
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logmill", description="Analyze log folders with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {"sql": sql, "archive_logs": archive_logs, **JOBS}.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    def add_flag(name: str, **kwargs: Any) -> None:
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)

    parser.set_defaults(job=job)
    parser.add_argument(
        "location", help="a log folder, or a log home that holds several"
    )
    add_flag(
        "show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to print (default: %(default)s)",
    )
    add_flag(
        "save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder instead",
    )
    add_flag(
        "options",
        type=_option,
        nargs="+",
        default=(),
        metavar="NAME=VALUE",
        help="options for reading the logs",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "scope":
            for flag, settings in _SCOPE_FLAGS.items():
                add_flag(flag, **settings)
        elif (
            parameter.default is parameter.empty
            and parameter.kind is not parameter.VAR_KEYWORD
        ):
            parser.add_argument(name)
        elif parameter.annotation in _FLAG_TYPES:
            add_flag(
                name,
                default=parameter.default,
                help="default: %(default)s",
                **_FLAG_TYPES[parameter.annotation],
            )
