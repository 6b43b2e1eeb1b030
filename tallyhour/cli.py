"""Command-line interface: ``tallyhour <job> --input <folder> [options]``.

Options are derived from each job's signature, so every job can be run here without extra wiring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyhour import catalog
from tallyhour.periods import to_utc
from tallyhour.session import build_session
from tallyhour.sources.inputs import Inputs
from tallyhour.sources.schemas import InputError
from tallyhour.sources.scratch import scratch_scope
from tallyhour.sources.store import Store
from tallyhour.streaming.runner import TriggerConfig
from tallyhour.terms import Terms

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    return to_utc(datetime.fromisoformat(text))


def parse_duration(text: str) -> timedelta:
    """Parse a duration given as a number followed by s, m, h or d."""
    if text[-1:] not in _DURATION_UNITS:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[text[-1]]: float(text[:-1])})


def load_terms_file(path: str) -> Terms:
    """Load ``Terms`` from a TOML file with any subset of its fields. ``vault`` and ``selector`` are hex strings."""
    try:
        with open(path, "rb") as file:
            fields = tomllib.load(file)
        for name in {"vault", "selector"} & fields.keys():
            fields[name] = bytes.fromhex(fields[name].removeprefix("0x"))
        return Terms(**fields)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def parse_named_input(text: str) -> tuple[str, str]:
    """Parse ``name=location`` into an input's name and location."""
    name, location = text.split("=", 1)
    return name, location


def _build_inputs(
    spark: SparkSession, folder: str | None, tables: list[tuple], stored: list[tuple]
) -> Inputs:
    overrides = {name: spark.table(table) for name, table in tables}
    for name, path in stored:
        root, _, table = path.rstrip("/").rpartition("/")
        if table not in (store := Store(spark, root or ".")):
            raise InputError(f"{name}: no job has published {path}")
        overrides[name] = store.read(table)
    return Inputs(spark, folder, **overrides)


# argparse settings for an option, keyed by the type annotation of the job parameter.
_OPTION_KINDS: dict[str, dict[str, Any]] = {
    "bool": {"action": "store_true"},
    "str": {"metavar": "NAME"},
    "int": {"type": int, "metavar": "N"},
    "float": {"type": float, "metavar": "X"},
    "date": {"type": date.fromisoformat, "metavar": "DATE"},
    "datetime": {"type": parse_timestamp, "metavar": "TIME"},
    "timedelta": {"type": parse_duration, "metavar": "DURATION"},
    "Sequence[datetime]": {"type": parse_timestamp, "nargs": "*", "metavar": "TIME"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhour", description="Compute and audit payouts on token balances."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in catalog.JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=catalog.get_job_summary(name),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    add = subparser.add_argument
    add(
        "--input",
        default=None,
        metavar="FOLDER",
        help="folder that holds the input tables",
    )
    named_input_kwargs = {"action": "append", "default": [], "type": parse_named_input}
    add(
        "--table",
        metavar="INPUT=TABLE",
        help="read one input from a catalog table instead",
        **named_input_kwargs,
    )
    add(
        "--stored",
        metavar="INPUT=FOLDER/TABLE",
        help="read one input from another job's output instead",
        **named_input_kwargs,
    )
    add(
        "--save",
        default=None,
        metavar="PATH",
        help="write the result to this new path instead of showing it",
    )
    add(
        "--format",
        default="parquet",
        choices=["parquet", "csv", "json"],
        help="file format for --save",
    )
    add(
        "--show", default=200, type=int, metavar="N", help="rows to show (default: 200)"
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "as_of":
            add(
                "--as-of",
                type=parse_timestamp,
                default=datetime.now(UTC),
                metavar="TIME",
                help="the clock (default: now)",
            )
        elif name == "terms":
            add(
                "--terms",
                type=load_terms_file,
                metavar="FILE",
                help="TOML file with the programme's terms",
            )
        elif name == "output":
            add(
                "--output",
                required=True,
                metavar="FOLDER",
                help="folder in which the job keeps its tables",
            )
        elif name == "pace":
            add(
                "--max-files-per-batch",
                type=int,
                metavar="N",
                help="split a backlog into batches of N files",
            )
            add(
                "--poll-every",
                type=parse_duration,
                metavar="DURATION",
                help="keep running, as in 30s or 5m",
            )
        else:
            option_kwargs = _OPTION_KINDS[parameter.annotation.removesuffix(" | None")]
            help_text = f"default: {parameter.default}" if parameter.default else None
            add(f"--{name.replace('_', '-')}", help=help_text, **option_kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job_name, save_path, file_format, n_rows = (
        options.pop(key) for key in ("job", "save", "format", "show")
    )
    input_locations = [options.pop(key) for key in ("input", "table", "stored")]
    trigger_options = {
        key: options.pop(key)
        for key in ("max_files_per_batch", "poll_every")
        if key in options
    }
    if trigger_options:
        options["pace"] = TriggerConfig(**trigger_options)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhour").setLevel(logging.INFO)
    try:
        with scratch_scope():
            spark = build_session()
            result = catalog.JOBS[job_name](
                spark, _build_inputs(spark, *input_locations), **options
            )
            if save_path:
                result.write.format(file_format).option("header", True).save(save_path)
            else:
                result.show(n_rows, truncate=False)
    except (ValueError, AnalysisException) as error:
        print(f"tallyhour {job_name}: {error}", file=sys.stderr)
        return 1
    return 0
