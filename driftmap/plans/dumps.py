"""Jobs that extract and parse raw dump payloads and store the resulting table documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, length, lit, when

from driftmap.operators.catalog import verify_fingerprints
from driftmap.operators.dumps import (
    LINE_KEY,
    SCHEMA_DUMP,
    Markers,
    ParsedDumps,
    get_latest_documents,
    mark_lines,
    measure_payloads,
)
from driftmap.operators.snapshots import all_properties, column_count
from driftmap.schemas import (
    DUMP_KEY_COLS,
    LOAD_POSITION_COLS,
    RAW_DUMP_OBJECT_SCHEMA,
    VERSION_KEY_COLS,
)
from driftmap.sources.dump_files import DumpNames, fleet_dumps
from driftmap.sources.ingestion import save_rejects, save_snapshots
from driftmap.sources.output import OutputFolder
from driftmap.sources.tables import read_input
from driftmap.sources.text_files import read_text_lines

_NAME_COLS = ["file_name", "schema_name", "table_name"]


def extract_dump_payload(
    spark: SparkSession, data_dir: str, markers: Markers = Markers()
) -> DataFrame:
    """Locate the JSON payload between each dump's header and footer, or report why it is missing."""
    marked_lines_df = mark_lines(read_input(spark, data_dir, "dump_lines"), markers)
    return measure_payloads(marked_lines_df, payload_lines=lit(1)).select(
        *DUMP_KEY_COLS,
        "status",
        "first_line_no",
        "last_line_no",
        "payload_lines",
        "total_lines",
    )


def inspect_dump_files(
    spark: SparkSession,
    dump_dir: str,
    names: DumpNames = DumpNames(),
    markers: Markers = Markers(),
) -> DataFrame:
    """Report the ``path``, encoding and payload line range of each dump file in a directory."""
    marked_lines_df = mark_lines(
        read_text_lines(fleet_dumps(spark, dump_dir, names)), markers
    )
    return measure_payloads(
        marked_lines_df,
        [*DUMP_KEY_COLS, "encoding", "path"],
        payload_chars=length("line_text"),
    ).select(
        *DUMP_KEY_COLS,
        "encoding",
        "status",
        "total_lines",
        col("first_line_no").alias("first_line"),
        col("last_line_no").alias("last_line"),
        "payload_chars",
        "path",
    )


def parse_dump_documents(
    spark: SparkSession, data_dir: str, markers: Markers = Markers()
) -> DataFrame:
    """Parse the payloads of valid dumps into one row per JSON object."""
    documents_df = _parse_dumps(spark, data_dir, markers).documents()
    return documents_df.select(
        *LINE_KEY,
        "position",
        *_NAME_COLS,
        column_count(),
        "hierarchy",
        _property_char_count(),
    )


def dump_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    markers: Markers = Markers(),
) -> DataFrame:
    """Write the latest document per table and dump to ``dump_documents`` and quarantine invalid dumps."""
    dumps = _parse_dumps(spark, data_dir, markers)
    output = OutputFolder(spark, output_dir)
    save_rejects(output, dumps, strict=strict, merging=False)
    latest_df = get_latest_documents(dumps.documents(), count("*").alias("copies"))
    stored_df = output.save(
        "dump_documents", DUMP_KEY_COLS, latest_df, scope=dumps.verdicts
    )
    return stored_df.select(
        *DUMP_KEY_COLS, *_NAME_COLS, "line_no", column_count(), "hierarchy", "copies"
    )


def dump_snapshot_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    markers: Markers = Markers(),
) -> DataFrame:
    """Merge each version's schema and hierarchy dumps into ranked table documents in ``snapshots``."""
    snapshots_df = save_snapshots(
        OutputFolder(spark, output_dir),
        _parse_dumps(spark, data_dir, markers),
        strict=strict,
    )
    return snapshots_df.select(
        *VERSION_KEY_COLS, *_NAME_COLS, column_count(), *LOAD_POSITION_COLS
    )


def quarantine_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    markers: Markers = Markers(),
) -> DataFrame:
    """Write all dump errors and warnings to ``dump_rejects``."""
    rejects_df = save_rejects(
        OutputFolder(spark, output_dir),
        _parse_dumps(spark, data_dir, markers),
        strict=strict,
    )
    return rejects_df.select(
        *DUMP_KEY_COLS,
        "stage",
        "reason",
        "line_no",
        "position",
        "file_name",
        "is_fatal",
    )


def verify_dump_fingerprints(
    spark: SparkSession, data_dir: str, markers: Markers = Markers()
) -> DataFrame:
    """Recompute each dumped column's fingerprint to detect altered documents before they are reported as drift."""
    lines_df = read_input(spark, data_dir, "dump_lines").filter(
        col("dump_kind") == SCHEMA_DUMP
    )
    documents_df = ParsedDumps.of(lines_df, markers, RAW_DUMP_OBJECT_SCHEMA).documents()
    raw_documents_df = documents_df.withColumn(
        "table_name", when(~col("is_unnamed"), col("table_name"))
    )
    return verify_fingerprints(get_latest_documents(raw_documents_df))


def _parse_dumps(spark: SparkSession, data_dir: str, markers: Markers) -> ParsedDumps:
    return ParsedDumps.of(read_input(spark, data_dir, "dump_lines"), markers)


def _property_char_count() -> Column:
    concatenated_values = concat_ws("", all_properties()["property_value"])
    return length(concatenated_values).cast("bigint").alias("property_chars")
