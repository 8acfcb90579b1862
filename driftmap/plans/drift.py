"""End-to-end jobs that build the comparison log and both summaries from dumps, catalog exports or snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from driftmap.functions.changes import ACTION_COUNTS
from driftmap.functions.names import document_file_name
from driftmap.operators import catalog
from driftmap.operators.comparison import (
    build_change_log,
    match_all_documents,
    match_snapshots,
)
from driftmap.operators.dependencies import DependencyGraph
from driftmap.operators.dumps import Markers, ParsedDumps
from driftmap.operators.export import DEFAULT_SCOPE, Scope
from driftmap.operators.load_order import load_order
from driftmap.operators.summaries import DETAIL_COLS
from driftmap.operators.versions import (
    get_compared_versions,
    filter_comparisons_by_versions,
    successive_comparisons,
)
from driftmap.plans.catalog import schema_metadata_extract
from driftmap.plans.ordering import table_sequence_export
from driftmap.schemas import (
    TABLE_JOIN_KEYS,
    LOAD_POSITION_COLS,
    TABLE_KEY_COLS,
    VERSION_KEY_COLS,
    VERSION_FIELDS,
)
from driftmap.scratch import disposable_scratch, shuffle_cleanup, stage
from driftmap.session import run_concurrently
from driftmap.sources.archive import DEFAULT_BATCH_COUNT, ComparisonArchive
from driftmap.sources.dump_files import DumpNames, fleet_dumps, plain_dumps
from driftmap.sources.ingestion import (
    read_log_file_records,
    save_corrupt_documents,
    save_snapshots,
    snapshot_store,
)
from driftmap.sources.json_documents import read_table_files
from driftmap.sources.listing import FileSet
from driftmap.sources.output import OutputFolder
from driftmap.sources.plain_reports import read_plain_reports, write_plain_reports
from driftmap.sources.reported_dumps import ReportedDumps
from driftmap.sources.reports import (
    ComparisonLog,
    write_all_reports,
    write_log,
    write_summaries,
)
from driftmap.sources.tables import read_export, read_input
from driftmap.sources.text_files import read_parts


def schema_drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    ignore: Sequence[str] = (),
    strict: bool = False,
    markers: Markers = Markers(),
    all_members: bool = False,
    only_new: bool = False,
) -> DataFrame:
    """Run the main job: build every database's comparison log and both summaries from raw dumps.

    Writes the merged ``snapshots`` and the ``dump_rejects``, and returns the detailed summary. A
    version with a rejected dump is skipped, and the versions before and after it are compared instead.
    With ``all_members``, any additional fields in the column records are also compared. With ``only_new``,
    the run is incremental: it parses only versions with new lines since the last run into this output
    directory, and reports only the affected comparisons.
    """
    lines = read_input(spark, data_dir, "dump_lines")
    output = OutputFolder(spark, output_dir)
    reported_dumps = ReportedDumps(output)
    dumps = ParsedDumps.of(
        reported_dumps.new_lines(lines) if only_new else lines,
        markers,
        all_members=all_members,
    )
    snapshots = save_snapshots(output, dumps, strict=strict)
    comparisons = dumps.comparisons()
    if only_new:
        comparisons = stage(reported_dumps.changed_comparisons(dumps))
        snapshots = snapshot_store(output).read_matching(
            get_compared_versions(comparisons)
        )
    log = _compare_stored_snapshots(
        snapshots, comparisons, ignore, 0 if only_new else dumps.records
    )
    detailed_summary = write_all_reports(output, log, run_time, strict)
    reported_dumps.record(dumps)
    return detailed_summary


def dump_files_drift_report(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    ignore: Sequence[str] = (),
    strict: bool = False,
    names: DumpNames = DumpNames(),
    markers: Markers = Markers(),
    all_members: bool = False,
) -> DataFrame:
    """Run the main job on dump files. Rejected records also include their source file.

    ``dump_dir`` contains ``database_id=<id>/version_no=<number>`` partitions, or is the output directory of
    ``schema_metadata_extract`` and ``table_sequence_export``.
    """
    output = OutputFolder(spark, output_dir)
    log = _compare_files(
        fleet_dumps(spark, dump_dir, names),
        output,
        ignore,
        strict,
        markers,
        all_members,
    )
    return write_all_reports(output, log, run_time, strict)


def publish_report_sets(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    ignore: Sequence[str] = (),
    strict: bool = False,
    names: DumpNames = DumpNames(),
    markers: Markers = Markers(),
    declared_only: bool = False,
) -> DataFrame:
    """Publish each comparison of dump files as a directory of three single-file CSV reports without id columns.

    Uses the same directory layout as ``dump_files_drift_report``. Compares every field in the column
    records unless ``declared_only`` is set. All report sets are published together and listed in
    ``finished_reports``. Returns the records read back from the published files.
    """
    files = fleet_dumps(spark, dump_dir, names)
    output = OutputFolder(spark, output_dir)
    log = _compare_files(files, output, ignore, strict, markers, not declared_only)
    return read_plain_reports(spark, write_plain_reports(output, log, run_time, strict))


def two_folder_drift_report(
    spark: SparkSession,
    new_dir: str,
    old_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    ignore: Sequence[str] = (),
    strict: bool = False,
    names: DumpNames = DumpNames(),
    markers: Markers = Markers(),
    all_members: bool = False,
    plain: bool = False,
) -> DataFrame:
    """Compare dumps in two unpartitioned directories, write all three reports and return the comparison log.

    Stores and reports label the old and new inputs as versions 1 and 2 of database 0. A rejected dump
    produces no rows. With ``plain``, each report is written as a single file without those ids.
    """
    files = plain_dumps(spark, new_dir, old_dir, names)
    output = OutputFolder(spark, output_dir)
    log = _compare_files(files, output, ignore, strict, markers, all_members)
    if plain:
        write_plain_reports(output, log, run_time, strict, by_version=False)
    else:
        write_all_reports(output, log, run_time, strict)
    return log.rows.drop(*VERSION_KEY_COLS)


def compare_dump_files(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    ignore: Sequence[str] = (),
    strict: bool = False,
    names: DumpNames = DumpNames(),
    markers: Markers = Markers(),
    all_members: bool = False,
) -> DataFrame:
    """Like ``dump_files_drift_report``, but write only the comparison log, and return its ``path``."""
    output = OutputFolder(spark, output_dir)
    log = _compare_files(
        fleet_dumps(spark, dump_dir, names),
        output,
        ignore,
        strict,
        markers,
        all_members,
    )
    return spark.range(1).select(lit(write_log(output, log, run_time)).alias("path"))


def chained_drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    ignore: Sequence[str] = (),
    scope: Scope = DEFAULT_SCOPE,
    all_members: bool = False,
) -> DataFrame:
    """Run the extract, compare and summarize jobs in sequence, each reading the previous job's output files.

    Returns the detailed summary, with the number of ``log_rows`` that were read back for each table.
    """
    output = OutputFolder(spark, output_dir)
    run_time = run_time or datetime.now()
    extract_jobs = (schema_metadata_extract, table_sequence_export)
    output_path = output.path
    # Jobs exchange data only through files, so each job's scratch tables can be deleted before the next starts.
    with shuffle_cleanup(spark):
        with disposable_scratch(spark):
            run_concurrently(
                spark,
                *[
                    partial(job, spark, data_dir, output_path, scope)
                    for job in extract_jobs
                ],
            )
        with disposable_scratch(spark):
            log_path_row = compare_dump_files(
                spark,
                output_path,
                output_path,
                run_time,
                ignore,
                all_members=all_members,
            ).first()
        _, table_summaries = write_summaries(
            output, *read_log_file_records(output, log_path_row.path), run_time
        )
    return table_summaries.select(
        *DETAIL_COLS, sum(map(col, ACTION_COUNTS)).alias("log_rows")
    )


def catalog_drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    ignore: Sequence[str] = (),
    scope: Scope = DEFAULT_SCOPE,
    only_new: bool = False,
) -> DataFrame:
    """Extract catalog exports, compute load order, compare successive versions and write all three reports.

    Writes ``catalog_snapshots``, including load order, and returns the comparison log. With ``only_new``,
    the run is incremental: it extracts only versions not yet reported in this output directory, and
    compares them with the adjacent stored versions.
    """
    output, export = OutputFolder(spark, output_dir), read_export(spark, data_dir)
    catalog_store = output.store("catalog_snapshots", VERSION_KEY_COLS)
    reported_store = output.store("reported_versions", VERSION_KEY_COLS, VERSION_FIELDS)
    versions = export.distinct("sys_tables", *VERSION_KEY_COLS)
    if only_new:
        versions = stage(
            versions.join(reported_store.read(), VERSION_KEY_COLS, "left_anti")
        )
        export = export.of_versions(versions)
        comparisons = filter_comparisons_by_versions(
            versions, successive_comparisons(versions.union(reported_store.read()))
        )
    else:
        comparisons = successive_comparisons(versions)

    def build_documents() -> DataFrame:
        version_registry = read_input(spark, data_dir, "db_versions")
        return catalog.nest_table_documents(
            catalog.build_column_catalog(export, version_registry, scope)
        )

    compute_load_order = partial(load_order, DependencyGraph(export, scope))
    with shuffle_cleanup(spark):
        table_order, documents, comparisons = run_concurrently(
            spark, compute_load_order, build_documents, partial(stage, comparisons)
        )
        catalog_store.replace(
            catalog.attach_load_order(documents, table_order), versions
        )
        compared_versions = get_compared_versions(comparisons)
        snapshots = (
            catalog_store.read_matching(compared_versions)
            if only_new
            else catalog_store.last_written()
        )
        log = _compare_stored_snapshots(snapshots, comparisons, ignore)
        write_all_reports(output, log, run_time)
    reported_store.replace(versions)
    return log.rows


def snapshot_drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    ignore: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Compare successive stored snapshots, write all three reports and return the detailed summary."""
    documents = read_input(spark, data_dir, "snapshot_docs")
    log = _compare_documents(documents, documents, ignore)
    return write_all_reports(OutputFolder(spark, output_dir), log, run_time, strict)


def table_files_drift_report(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    ignore: Sequence[str] = (),
    skip: Sequence[str] = (),
    strict: bool = False,
    old_dir: str | None = None,
    all_members: bool = False,
) -> DataFrame:
    """Write all three reports from snapshots stored as one JSON file per table, and return the comparison log.

    ``snapshot_dir`` is partitioned by database and version. With ``old_dir``, it is instead the
    unpartitioned directory of the new version. A corrupt file is recorded in ``damaged_documents``, and
    its table is then reported as added or deleted.
    """
    output = OutputFolder(spark, output_dir)
    table_files = read_table_files(spark, snapshot_dir, old_dir, skip, all_members)
    save_corrupt_documents(output, table_files.damaged, strict=strict)
    log = _compare_documents(table_files.documents, table_files.versions, ignore)
    write_all_reports(output, log, run_time, strict)
    return log.rows


def resume_comparisons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    installments: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Run only the snapshot comparisons that earlier runs have not completed, and count each log's actions."""
    archive = ComparisonArchive(OutputFolder(spark, output_dir))
    archive.catch_up(read_input(spark, data_dir, "snapshot_docs"), installments)
    return archive.action_counts()


def attach_load_order(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List each exported table's document with its load position, or null if it is not in the load order."""
    export = read_export(spark, data_dir)
    tables = (
        catalog.build_column_catalog(export, scope=scope)
        .groupBy(
            *TABLE_JOIN_KEYS,
            document_file_name("schema_name", "table_name").alias("file_name"),
        )
        .agg(count("*").cast("int").alias("column_count"))
    )
    # Computing the load order takes many small steps that leave cores idle, so count the columns concurrently.
    compute_load_order = partial(load_order, DependencyGraph(export, scope))
    with shuffle_cleanup(spark):
        ranked_tables = catalog.attach_load_order(
            *run_concurrently(spark, partial(stage, tables), compute_load_order)
        )
    return ranked_tables.select(
        *TABLE_KEY_COLS, "file_name", "column_count", *LOAD_POSITION_COLS
    )


def _compare_files(
    file_set: FileSet,
    output: OutputFolder,
    ignore: Sequence[str],
    strict: bool,
    markers: Markers,
    all_members: bool,
) -> ComparisonLog:
    with shuffle_cleanup(output.spark):
        dumps = ParsedDumps.of(
            read_parts(file_set), markers, all_members=all_members, may_repeat=False
        )
        snapshots = save_snapshots(output, dumps, file_set.files, strict=strict)
        return _compare_stored_snapshots(
            snapshots, dumps.comparisons(), ignore, dumps.records
        )


def _compare_stored_snapshots(
    snapshots: DataFrame,
    comparisons: DataFrame,
    ignore: Sequence[str],
    records: int = 0,
) -> ComparisonLog:
    pairs = match_all_documents(snapshots, comparisons, records)
    return ComparisonLog.of(build_change_log(pairs, ignore), comparisons)


def _compare_documents(
    documents: DataFrame, versions: DataFrame, ignore: Sequence[str]
) -> ComparisonLog:
    comparisons = stage(successive_comparisons(versions))
    return ComparisonLog.of(
        build_change_log(match_snapshots(documents, comparisons), ignore), comparisons
    )
