"""Run a job from the command line. Its options are its parameters."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from forecourt.jobs import JOBS
from forecourt.rules import STANDARD_CODES, Codes
from forecourt.session import build_session
from forecourt.sources.locations import TEXT_FORMATS, Database, Folder
from forecourt.sources.tables import SalesTables
from forecourt.sources.till_system import TillDatabase
from forecourt.sources.warehouse import Warehouse

_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    spark = build_session(f"forecourt {arguments.job}")
    if arguments.folder:
        location = Folder(spark, arguments.folder, arguments.folder_format)
    elif arguments.warehouse:
        location = Warehouse(spark, arguments.warehouse)
    elif arguments.database:
        location = Database(spark, arguments.database)
    else:
        location = TillDatabase(spark, arguments.till_database)
    tables = SalesTables(
        location, _resolve_parameter("codes", STANDARD_CODES, arguments)
    )

    options = {
        p.name: _resolve_parameter(p.name, p.default, arguments)
        for p in _get_job_parameters(arguments.job)
    }
    result = JOBS[arguments.job](spark, tables, **options)
    if arguments.result:
        writer = result.write.options(**TEXT_FORMATS.get(arguments.result_format, {}))
        writer.save(arguments.result, arguments.result_format)
    else:
        result.show(_PREVIEW_ROWS)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "forecourt", description="Sales-incentive analytics on Spark."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        purpose = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=purpose.splitlines()[0], description=purpose
        )

        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--folder", help="folder with one file or folder per table")
        source.add_argument("--warehouse", help="output folder of warehouse_load")
        source.add_argument("--database", help="catalog database with the tables")
        source.add_argument(
            "--till-database", help="catalog database of the till software itself"
        )
        command.add_argument(
            "--folder-format", default="parquet", help="default: parquet"
        )
        command.add_argument(
            "--result", help="new folder for the result; default: show a preview"
        )
        command.add_argument(
            "--result-format", default="parquet", help="default: parquet"
        )
        _add_option(command.add_argument_group("codes"), "codes", Codes, STANDARD_CODES)

        options = command.add_argument_group("job options")
        for parameter in _get_job_parameters(name):
            _add_option(
                options, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def _get_job_parameters(job: str) -> list[inspect.Parameter]:
    """A job's parameters after the session and the source."""
    return list(inspect.signature(JOBS[job]).parameters.values())[2:]


def _add_option(group, name: str, annotation: Any, default: Any) -> None:
    """Offer a parameter as an option or, if it is a dataclass, as one option per field."""
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(group, field.name, field.type, getattr(default, field.name))
        return

    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        reading = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, dict):
        reading = {"type": _labelled_ids, "metavar": "LABEL=ID,..."}
    elif get_origin(annotation) is Sequence:
        reading = {"type": _make_value_parser(get_args(annotation)[0]), "nargs": "+"}
    else:
        reading = {"type": _make_value_parser(annotation)}
    flag = "--" + name.replace("_", "-")
    group.add_argument(flag, default=default, help="default: %(default)s", **reading)


def _make_value_parser(value_type: type):
    def read(text: str) -> Any:
        if text == "none":
            return None
        try:
            return date.fromisoformat(text) if value_type is date else value_type(text)
        except (ValueError, ArithmeticError) as error:
            raise argparse.ArgumentTypeError(
                f"not a {value_type.__name__}: {text}"
            ) from error

    return read


def _labelled_ids(text: str) -> dict[str, int]:
    return {
        label: int(number)
        for label, number in (pair.split("=") for pair in text.split(","))
    }


def _resolve_parameter(name: str, default: Any, arguments: argparse.Namespace) -> Any:
    """A parameter's value, put together again from its fields if it is a dataclass."""
    if not dataclasses.is_dataclass(default):
        return getattr(arguments, name)
    names = [field.name for field in dataclasses.fields(default)]
    return type(default)(
        **{n: _resolve_parameter(n, getattr(default, n), arguments) for n in names}
    )
