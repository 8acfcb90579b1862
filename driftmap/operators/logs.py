"""Convert comparison logs to *records*: log rows with a parsed three-part field name and a ``log_position``.

Records are built from archived CSV lines or directly from a comparison. Summaries accept either source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    struct,
    when,
)

from driftmap.functions.changes import ACTIONS
from driftmap.functions.names import parse_field_name, is_field_name
from driftmap.functions.text import (
    is_blank,
    is_csv_record,
    strip_carriage_return,
    parse_csv_record,
    parse_timestamp,
)
from driftmap.schemas import LOG_RECORD_TYPES, VERSION_KEY_COLS

LOG_LINE_KEY = [*VERSION_KEY_COLS, "line_no"]

_RECORD = "record"
_BLANK = "blank"
_HEADER = "header"
_MALFORMED_NAME = "malformed_field_name"


def deduplicate_lines(log_lines: DataFrame) -> DataFrame:
    """Deduplicate archived lines by key. When streaming, Spark retains state for all earlier batches."""
    return log_lines.select(*LOG_LINE_KEY, "line_text").dropDuplicates(LOG_LINE_KEY)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse deduplicated lines into typed fields and a ``verdict``. Only rejected lines keep their text."""
    text, fields = col("line_text"), col("fields")
    parsed_fields = when(
        is_csv_record(text, len(LOG_RECORD_TYPES)),
        parse_csv_record(text, list(LOG_RECORD_TYPES)),
    )
    parse_status = (
        when(is_blank(text), _BLANK)
        .when(fields.isNull(), "malformed_csv")
        .when(
            (fields["FullFieldName"] == "FullFieldName")
            & (fields["Action"] == "Action"),
            _HEADER,
        )
        .when(~fields["Action"].isin(*ACTIONS).eqNullSafe(True), "unknown_action")
        .when(is_field_name(fields["FullFieldName"]), _RECORD)
        .otherwise(_MALFORMED_NAME)
    )
    # Exploding a one-element array blocks predicate pushdown, which would repeat the CSV parsing in later filters.
    return (
        lines.withColumn("line_text", strip_carriage_return("line_text"))
        .withColumn("fields", explode(array(parsed_fields)))
        .withColumn("verdict", parse_status)
        .select(
            *LOG_LINE_KEY,
            *[
                _try_cast_text(fields[name], data_type).alias(name)
                for name, data_type in LOG_RECORD_TYPES.items()
            ],
            "verdict",
            when(_is_rejected(), text).alias("line_text"),
        )
    )


def get_valid_records(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_log_lines``, using the line number as ``log_position``."""
    return (
        parsed_lines.filter(col("verdict") == _RECORD)
        .select(*LOG_LINE_KEY, *LOG_RECORD_TYPES)
        .withColumns(
            {**parse_field_name(col("FullFieldName")), "log_position": col("line_no")}
        )
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines from ``parse_log_lines`` that are not valid records, headers or blank."""
    return parsed_lines.filter(_is_rejected()).select(
        *LOG_LINE_KEY, col("verdict").alias("reason"), "line_text"
    )


def log_sort_key() -> Column:
    """Return the case-insensitive sort key for a comparison log: field name, then file name."""
    return struct(
        lower("FullFieldName").alias("field"), lower("FileName").alias("file")
    )


def to_log_records(change_log: DataFrame) -> DataFrame:
    """Convert ``build_change_log`` output to the records that parsing its log file would produce."""
    field_name = col("FullFieldName")
    return change_log.filter(is_field_name(field_name)).withColumns(
        {**parse_field_name(field_name), "log_position": log_sort_key()}
    )


def is_unsummarized() -> Column:
    """Return whether ``to_log_records`` drops a change log row because its field name is null or malformed."""
    return ~is_field_name(coalesce("FullFieldName", lit("")))


def unsummarized_rows(change_log: DataFrame) -> DataFrame:
    """Return the ``build_change_log`` rows that ``to_log_records`` drops, with a ``reason`` column."""
    return change_log.filter(is_unsummarized()).withColumn(
        "reason", lit(_MALFORMED_NAME)
    )


def _is_rejected() -> Column:
    return ~col("verdict").isin(_RECORD, _BLANK, _HEADER)


def _try_cast_text(text: Column, data_type: str) -> Column:
    return (
        parse_timestamp(text)
        if data_type == "TIMESTAMP_NTZ"
        else text.try_cast(data_type)
    )
