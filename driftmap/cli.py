"""Command-line interface: ``python -m driftmap <job> ...``.

Each public function in the ``plans`` modules is exposed as a subcommand, with options derived from
its parameters. Each streaming job is also exposed as a subcommand.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from types import ModuleType
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from driftmap.errors import InvalidInputError, RejectedInputError
from driftmap.files import list_directory
from driftmap.operators.dumps import Markers
from driftmap.operators.export import Scope
from driftmap.operators.relational import union_all
from driftmap.plans import (
    catalog,
    drift,
    dumps,
    insights,
    lake,
    live,
    logs,
    ordering,
    rows,
    snapshots,
    upkeep,
)
from driftmap.scratch import disposable_scratch
from driftmap.session import build_session
from driftmap.sources.dump_files import DumpNames
from driftmap.streaming.dumps import DumpIngest, DumpPairing
from driftmap.streaming.job import StreamJob
from driftmap.streaming.logs import DailyChangeCounts
from driftmap.streaming.snapshots import ChangeFeed, CurrentTables

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    drift,
    catalog,
    live,
    ordering,
    dumps,
    snapshots,
    logs,
    insights,
    lake,
    rows,
    upkeep,
)
_STREAM_JOBS = (DumpIngest, DumpPairing, CurrentTables, ChangeFeed, DailyChangeCounts)

# Parameters of these dataclass types expand to one CLI option per field.
_OPTION_GROUPS = (Scope, Markers, DumpNames)

_log = logging.getLogger("driftmap")


def discover_commands(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by command name."""
    stream_commands = {job.name: _make_stream_command(job) for job in _STREAM_JOBS}
    return (
        discover_commands(*_JOB_MODULES)
        | stream_commands
        | {"compact_stream_stores": _compact_stream_stores}
    )


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("driftmap", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in (offered or get_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--save-to", metavar="PATH", help="also write the result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run one job, print the first rows of its result and remove its scratch tables."""
    parser = build_parser(offered)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    save_to = options.pop("save_to")
    num_rows = options.pop("show")
    job = (offered or get_jobs())[name]
    for parameter, type_hint in get_type_hints(job).items():
        if type_hint in _OPTION_GROUPS:
            options[parameter] = type_hint(
                **{f.name: options.pop(f.name) for f in dataclasses.fields(type_hint)}
            )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    spark = build_session()
    start_time = time.monotonic()
    try:
        with disposable_scratch(spark):
            result_df = job(spark, **options)
            if save_to:
                result_df.write.parquet(save_to)
                result_df = spark.read.parquet(save_to)
            result_df.show(num_rows, truncate=60)
    except (InvalidInputError, RejectedInputError) as error:
        parser.exit(1, f"{name}: {error}\n")
    _log.info("%s finished in %.1f s", name, time.monotonic() - start_time)


def _make_stream_command(job_class: type[StreamJob]) -> Callable[..., DataFrame]:
    def command(
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> DataFrame:
        job = job_class(spark, output_dir)
        job.start(inbox, files_per_batch, interval).awaitTermination()
        return job.result()

    command.__doc__ = job_class.__doc__
    return command


def _compact_stream_stores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the small files of the stopped streams in a directory and list what can then be deleted."""
    checkpointed_jobs = [
        job
        for job in _STREAM_JOBS
        if job.name in list_directory(spark, f"{output_dir}/checkpoints")
    ]
    if not checkpointed_jobs:
        raise InvalidInputError(f"No stream has written to {output_dir}")
    return union_all([job(spark, output_dir).compact() for job in checkpointed_jobs])


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: Any
) -> None:
    if type_hint in _OPTION_GROUPS:
        for field in dataclasses.fields(type_hint):
            _add_option(
                parser, field.name, get_type_hints(type_hint)[field.name], field.default
            )
    elif parameter.name == "output_dir" and parameter.default is None:
        # Required because the job would otherwise write to the scratch directory, which is deleted on exit.
        parser.add_argument(
            "--output-dir", required=True, help="where the job's files are kept"
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **_get_argparse_kwargs(type_hint))
    else:
        _add_option(parser, parameter.name, type_hint, parameter.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, default: Any
) -> None:
    kwargs = {
        "default": default,
        "help": "default: %(default)s",
    } | _get_argparse_kwargs(type_hint)
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _get_argparse_kwargs(type_hint: Any) -> dict[str, Any]:
    if type_hint == Sequence[str]:
        return {"nargs": "*"}
    if type_hint is bool:
        return {"action": "store_true"}
    if hasattr(type_hint, "from_json"):
        return {
            "type": lambda path: type_hint.from_json(Path(path).read_text()),
            "help": "a JSON file",
        }
    # Parse an optional parameter as the first type in its union.
    base_type = getattr(type_hint, "__args__", [type_hint])[0]
    return {"type": datetime.fromisoformat if base_type is datetime else base_type}
