"""Persist parsed dumps and logs, and quarantine input that failed to parse.

In strict mode, rejects are still written so they can be inspected, and the run then fails before
writing anything else.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from driftmap.operators.dumps import ParsedDumps
from driftmap.operators.logs import (
    get_valid_records,
    deduplicate_lines,
    to_log_records,
    parse_log_lines,
    get_rejected_lines,
)
from driftmap.operators.relational import union_all
from driftmap.operators.snapshots import get_latest_documents
from driftmap.schemas import DUMP_KEY_COLS, VERSION_KEY_COLS
from driftmap.scratch import stage
from driftmap.session import run_concurrently
from driftmap.sources.log_files import archived_logs, written_log
from driftmap.sources.output import OutputFolder, fail_on_rejects
from driftmap.sources.reports import save_unsummarized
from driftmap.sources.store import KeyedParquetStore
from driftmap.sources.text_files import locate_lines, read_parts

SNAPSHOT_STORE_NAME = "snapshots"


def snapshot_store(output: OutputFolder) -> KeyedParquetStore:
    """Return the ``snapshots`` store, which holds full table documents keyed by database and version."""
    return output.store(SNAPSHOT_STORE_NAME, VERSION_KEY_COLS)


def write_snapshots(
    output: OutputFolder, documents: DataFrame, versions: DataFrame | None = None
) -> DataFrame:
    """Overwrite each version in ``documents`` with its latest documents and return the written rows.

    Pass the ``versions`` to replace explicitly if some of them may no longer have any documents.
    """
    return output.save(
        SNAPSHOT_STORE_NAME,
        VERSION_KEY_COLS,
        get_latest_documents(documents).drop("file_key"),
        versions,
    )


def save_rejects(
    output: OutputFolder,
    dumps: ParsedDumps,
    files: DataFrame | None = None,
    *,
    strict: bool = False,
    merging: bool = True,
) -> DataFrame:
    """Replace the stored rejects for these dumps and return the written rows.

    Rejects go to ``dump_rejects`` and include the source ``path`` if ``files`` is given. Jobs that process
    each dump independently pass ``merging=False``, which omits merge rejects and writes to
    ``split_rejects`` instead.
    """
    rejects = (
        union_all([dumps.rejects(), dumps.merge_rejects()])
        if merging
        else dumps.rejects()
    )
    if files is not None:
        rejects = locate_lines(rejects, files, DUMP_KEY_COLS)
    store_name, key_cols = (
        ("dump_rejects", VERSION_KEY_COLS)
        if merging
        else ("split_rejects", DUMP_KEY_COLS)
    )
    saved_rejects = output.save(store_name, key_cols, rejects, scope=dumps.verdicts)
    if strict:
        fail_on_rejects(saved_rejects.filter("is_fatal"))
    return saved_rejects


def save_snapshots(
    output: OutputFolder,
    dumps: ParsedDumps,
    files: DataFrame | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Save the rejects, write the merged documents to ``snapshots``, and return the written documents."""
    save_documents = partial(
        output.save,
        SNAPSHOT_STORE_NAME,
        VERSION_KEY_COLS,
        dumps.snapshots(),
        scope=dumps.verdicts,
    )
    if strict:
        save_rejects(output, dumps, files, strict=True)
        return save_documents()
    return run_concurrently(
        output.spark, save_documents, partial(save_rejects, output, dumps, files)
    )[0]


def save_corrupt_documents(
    output: OutputFolder, corrupt_df: DataFrame, *, strict: bool = False
) -> None:
    """Overwrite ``damaged_documents`` with a folder's corrupt documents, keyed by source file."""
    output.store("damaged_documents", ["source_file"]).overwrite(corrupt_df)
    if strict:
        fail_on_rejects(corrupt_df)


def validate_log_records(
    output: OutputFolder,
    log_lines: DataFrame,
    files: DataFrame | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse archived logs, write invalid lines to ``log_rejects``, and return the valid records."""
    parsed_lines = stage(parse_log_lines(deduplicate_lines(log_lines)))
    rejects = get_rejected_lines(parsed_lines)
    if files is not None:
        rejects = locate_lines(rejects, files, VERSION_KEY_COLS)
    saved_rejects = output.save(
        "log_rejects", VERSION_KEY_COLS, rejects, scope=parsed_lines
    )
    if strict:
        fail_on_rejects(saved_rejects)
    return get_valid_records(parsed_lines)


def read_log_file_records(
    output: OutputFolder, path: str, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return validated records from the written or archived logs at ``path``, and rows identifying each log."""
    if log := written_log(output.spark, path):
        save_unsummarized(output, log, strict=strict)
        return to_log_records(log.rows), log.comparisons
    logs = archived_logs(output.spark, path)
    return (
        validate_log_records(output, read_parts(logs), logs.files, strict=strict),
        logs.files,
    )
