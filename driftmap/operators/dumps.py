"""Parse raw lines of saved query output into validated table documents and merged snapshots.

A *dump* is one file, identified by a version and a ``dump_kind``. The schema dump describes each table's
columns and the hierarchy dump its load position. Lines are parsed independently, so even a very large
dump is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    forall,
    lit,
    lower,
    nullif,
    posexplode_outer,
    struct,
    transform,
    when,
)

from driftmap.functions.json_text import (
    is_intact,
    parse_object,
    parse_with_further_members,
    split_objects,
)
from driftmap.functions.names import document_file_name
from driftmap.functions.text import (
    contains_ignoring_case,
    contains_match,
    is_blank,
    strip_carriage_return,
    parse_timestamp,
)
from driftmap.operators.relational import join_lookup, latest_per_key, union_all
from driftmap.operators.versions import to_same_database_comparisons
from driftmap.schemas import (
    COLUMN_RECORD_TYPES,
    DUMP_KEY_COLS,
    DUMP_OBJECT_SCHEMA,
    EXTRA_MEMBERS_COL,
    LOAD_POSITION_COLS,
    RECORD_TIMESTAMP_COLS,
    UNKNOWN_TABLE,
    VERSION_KEY_COLS,
    json_member_name,
)
from driftmap.scratch import save_with_metrics, stage

SCHEMA_DUMP = "schema"
HIERARCHY_DUMP = "hierarchy"
DUMP_KINDS = (SCHEMA_DUMP, HIERARCHY_DUMP)
STATUS_OK = "ok"
LINE_KEY = [*DUMP_KEY_COLS, "line_no"]
DOCUMENT_COLUMNS = [
    "file_name",
    "schema_name",
    "table_name",
    "column_list",
    *LOAD_POSITION_COLS,
]
_POSITION_KEY = [*LINE_KEY, "position"]


@dataclass(frozen=True)
class Markers:
    """Payload delimiters for each dump kind: a substring of the first line and a regex found in the last.

    The defaults match the start of a dump's first object and the end of its last object.
    """

    schema_start: str = '{"schema_name":'
    schema_end: str = r"\}\]\}\z"
    hierarchy_start: str = '{"FullTableName":'
    hierarchy_end: str = r"\}"


def mark_lines(lines: DataFrame, markers: Markers = Markers()) -> DataFrame:
    """Filter lines to known dump kinds and add ``is_blank``, ``is_start`` and ``is_end`` flags."""
    text = col("line_text")

    def match_by_kind(
        predicate: Callable[[str], Column], schema_marker: str, hierarchy_marker: str
    ) -> Column:
        return when(
            col("dump_kind") == SCHEMA_DUMP, predicate(schema_marker)
        ).otherwise(predicate(hierarchy_marker))

    contains_text = partial(contains_ignoring_case, text)
    matches_regex = partial(contains_match, text)
    flags = {
        "is_blank": is_blank(text),
        "is_start": match_by_kind(
            contains_text, markers.schema_start, markers.hierarchy_start
        ),
        "is_end": match_by_kind(
            matches_regex, markers.schema_end, markers.hierarchy_end
        ),
    }
    supported_lines = lines.filter(col("dump_kind").isin(*DUMP_KINDS))
    return supported_lines.withColumn(
        "line_text", strip_carriage_return("line_text")
    ).withColumns(flags)


def find_payload_bounds(
    marked_lines: DataFrame, *aggregates: Column, keys: Sequence[str] = DUMP_KEY_COLS
) -> DataFrame:
    """Return each dump's ``status`` and, if ok, the first and last line numbers of its payload."""
    first_line_no = F.min(when(col("is_start"), col("line_no")))
    last_line_no = F.max(when(col("is_end"), col("line_no")))
    status = (
        when(bool_and("is_blank"), "empty")
        .when(first_line_no.isNull(), "no_start")
        .when(last_line_no >= first_line_no, STATUS_OK)
        .otherwise("no_end")
    )
    return marked_lines.groupBy(*keys).agg(
        status.alias("status"),
        when(last_line_no >= first_line_no, first_line_no).alias("first_line_no"),
        when(last_line_no >= first_line_no, last_line_no).alias("last_line_no"),
        *aggregates,
    )


def measure_payloads(
    marked_lines: DataFrame, keys: Sequence[str] = DUMP_KEY_COLS, **sums: Column
) -> DataFrame:
    """Extend ``find_payload_bounds`` with ``total_lines`` and sums over the payload, after deduplicating lines."""
    measures = [value.alias(name) for name, value in sums.items()]
    line_keys = [*keys, "line_no"]
    lines = stage(
        marked_lines.select(
            *line_keys, "is_blank", "is_start", "is_end", *measures
        ).dropDuplicates(line_keys)
    )
    bounds = find_payload_bounds(
        lines, count("line_no").alias("total_lines"), keys=keys
    )
    return (
        join_lookup(lines, bounds, keys)
        .groupBy(*bounds.columns)
        .agg(*[F.sum(when(_in_payload(), col(name))).alias(name) for name in sums])
    )


def parse_lines(
    lines: DataFrame, schema: str = DUMP_OBJECT_SCHEMA, all_members: bool = False
) -> DataFrame:
    """Parse each line into ``objects``, or flag it ``is_bad``; only malformed lines keep their raw text.

    A valid line contains JSON objects that conform to the declared schema, separated only by
    commas, square brackets and whitespace. With ``all_members``, records keep undeclared members.
    """
    parse = parse_with_further_members if all_members else parse_object
    objects = transform(
        split_objects(col("line_text")), lambda text: parse(text, schema)
    )
    return (
        lines.withColumn("objects", objects)
        .withColumn("is_bad", ~forall("objects", is_intact))
        .withColumns(
            {
                "objects": when(~col("is_bad"), col("objects")),
                "line_text": when(col("is_bad"), col("line_text")),
            }
        )
    )


def explode_lines(parsed_lines: DataFrame, all_members: bool = False) -> DataFrame:
    """Explode ``parse_lines`` output into one document row per object, with its 1-based ``position`` in the line.

    A line with no objects produces one row with a null position.
    """
    passthrough_cols = [name for name in parsed_lines.columns if name != "objects"]
    return parsed_lines.select(
        *passthrough_cols, posexplode_outer("objects").alias("index", "object")
    ).select(
        *passthrough_cols,
        (col("index") + 1).alias("position"),
        (coalesce("object.table_name", lit("")) == "").alias("is_unnamed"),
        *document_fields(col("object"), all_members),
    )


def extract_documents(exploded_lines: DataFrame) -> DataFrame:
    """Select the document rows from the output of ``explode_lines``."""
    return exploded_lines.filter(col("position").isNotNull()).select(
        *_POSITION_KEY, "is_unnamed", *DOCUMENT_COLUMNS
    )


def document_fields(dump_object: Column, all_members: bool = False) -> list[Column]:
    """Map a parsed dump object to the fields of a snapshot document."""
    fields = (
        [*COLUMN_RECORD_TYPES, EXTRA_MEMBERS_COL]
        if all_members
        else COLUMN_RECORD_TYPES
    )

    def to_column_record(element: Column) -> Column:
        values = {name: element[json_member_name(name)] for name in fields}
        values.update(
            {name: parse_timestamp(values[name]) for name in RECORD_TIMESTAMP_COLS}
        )
        return when(
            element.isNotNull(),
            struct(*[value.alias(name) for name, value in values.items()]),
        )

    table_name = coalesce(
        nullif(dump_object["table_name"], lit("")), lit(UNKNOWN_TABLE)
    )
    return [
        document_file_name(dump_object["schema_name"], table_name).alias("file_name"),
        dump_object["schema_name"].alias("schema_name"),
        table_name.alias("table_name"),
        transform(dump_object[json_member_name("column_list")], to_column_record).alias(
            "column_list"
        ),
        *[
            dump_object[json_member_name(name)].alias(name)
            for name in LOAD_POSITION_COLS
        ],
    ]


def get_latest_documents(documents: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the last document for each dump and ``file_key`` (the lowercase file name)."""
    keyed_documents = documents.drop("is_unnamed").withColumn(
        "file_key", lower("file_name")
    )
    return latest_per_key(
        keyed_documents,
        [*DUMP_KEY_COLS, "file_key"],
        ["line_no", "position"],
        *aggregates,
    )


@dataclass(frozen=True)
class ParsedDumps:
    """Dumps parsed in a single pass over their text. Each dump is accepted or rejected as a whole.

    ``verdicts`` holds the validation results per dump: the ``find_payload_bounds`` columns, ``total_lines``,
    ``is_accepted``, ``has_partner``, whether its version ``is_usable``, and the latest usable
    ``previous_version_no``. ``records`` is the number of column records across all lines.
    """

    lines: DataFrame
    verdicts: DataFrame
    records: int

    @classmethod
    def of(
        cls,
        dump_lines: DataFrame,
        markers: Markers = Markers(),
        schema: str = DUMP_OBJECT_SCHEMA,
        all_members: bool = False,
        may_repeat: bool = True,
    ) -> ParsedDumps:
        """Parse raw lines. A dump is accepted if it has a payload with no malformed lines.

        If ``may_repeat`` is set, lines are deduplicated first. Lines read from files can skip that shuffle.
        """
        raw_lines = dump_lines.select(*LINE_KEY, "line_text")
        unique_lines = raw_lines.dropDuplicates(LINE_KEY) if may_repeat else raw_lines
        parsed_lines = parse_lines(
            mark_lines(unique_lines, markers), schema, all_members
        )
        lines, record_count = save_with_metrics(
            explode_lines(parsed_lines, all_members), F.sum(array_size("column_list"))
        )
        bounds = find_payload_bounds(
            lines, count_if(coalesce("position", lit(1)) == 1).alias("total_lines")
        )
        is_accepted = (col("status") == STATUS_OK) & (
            count_if(col("is_bad") & _in_payload()) == 0
        )
        version_window = Window.partitionBy(*VERSION_KEY_COLS)
        history_window = Window.partitionBy("database_id", "dump_kind").orderBy(
            "version_no"
        )
        preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
        last_usable_version = F.max(when(col("is_usable"), col("version_no"))).over(
            preceding_window
        )
        validation_results = (
            join_lookup(lines, bounds, DUMP_KEY_COLS)
            .groupBy(*bounds.columns)
            .agg(is_accepted.alias("is_accepted"))
            .repartition("database_id")
            .withColumn(
                "has_partner", count("*").over(version_window) == len(DUMP_KINDS)
            )
            .withColumn(
                "is_usable",
                count_if("is_accepted").over(version_window) == len(DUMP_KINDS),
            )
            .withColumn("previous_version_no", last_usable_version)
        )
        return cls(lines, stage(validation_results), record_count or 0)

    def documents(self) -> DataFrame:
        """Return all documents in the payloads of accepted dumps, including duplicate and superseded ones."""
        return self._documents_of(self.verdicts.filter("is_accepted"))

    def usable_versions(self) -> DataFrame:
        """Return the versions whose schema dump and hierarchy dump were both accepted."""
        return self._usable().select(*VERSION_KEY_COLS)

    def comparisons(self) -> DataFrame:
        """Pair each usable version with the previous usable version of the same database."""
        return to_same_database_comparisons(
            self._usable().filter(col("previous_version_no").isNotNull())
        )

    def snapshots(self) -> DataFrame:
        """Return each table's last schema document, with the load position from its hierarchy document.

        Unusable versions and tables without a hierarchy document are excluded.
        """
        load_positions = self._tables.filter("is_ranked").select(
            *_POSITION_KEY, *LOAD_POSITION_COLS
        )
        documents = (
            extract_documents(self.lines)
            .filter(col("dump_kind") == SCHEMA_DUMP)
            .drop(*LOAD_POSITION_COLS)
        )
        return documents.join(load_positions, _POSITION_KEY).select(
            col("line_no").alias("write_id"), *VERSION_KEY_COLS, *DOCUMENT_COLUMNS
        )

    def rejects(self) -> DataFrame:
        """Return errors within individual dumps: missing payloads, malformed lines and unnamed tables."""
        missing_payloads = self.verdicts.filter(col("status") != STATUS_OK)
        is_malformed = col("is_bad")
        candidate_errors = self.lines.filter(
            is_malformed | col("is_unnamed") & col("position").isNotNull()
        )
        is_reportable = _in_payload() & (is_malformed | col("is_accepted"))
        parse_errors = join_lookup(
            candidate_errors, self.verdicts, DUMP_KEY_COLS
        ).filter(is_reportable)
        reason = when(is_malformed, "bad_json").otherwise("unnamed_table")
        detail_cols = (
            "line_no",
            "line_text",
            "position",
            when(~is_malformed, col("file_name")).alias("file_name"),
        )
        return union_all(
            [
                _build_error_rows(missing_payloads, "extract", col("status")),
                _build_error_rows(
                    parse_errors, "parse", reason, *detail_cols, is_fatal=is_malformed
                ),
            ]
        )

    def merge_rejects(self) -> DataFrame:
        """Return errors from merging a version's two dumps: a missing dump, or a table with no hierarchy document."""
        other_kind = when(col("dump_kind") == SCHEMA_DUMP, HIERARCHY_DUMP).otherwise(
            SCHEMA_DUMP
        )
        missing_dumps = self.verdicts.filter(~col("has_partner")).withColumn(
            "dump_kind", other_kind
        )
        unranked_tables = self._tables.filter(~col("is_ranked"))
        detail_cols = ("line_no", "position", "file_name")
        return union_all(
            [
                _build_error_rows(missing_dumps, "merge", lit("missing_dump")),
                _build_error_rows(
                    unranked_tables,
                    "merge",
                    lit("no_hierarchy"),
                    *detail_cols,
                    is_fatal=False,
                ),
            ]
        )

    def _usable(self) -> DataFrame:
        return self.verdicts.filter(
            col("is_usable") & (col("dump_kind") == SCHEMA_DUMP)
        )

    def _documents_of(self, dumps: DataFrame) -> DataFrame:
        return extract_documents(
            join_lookup(self.lines, dumps, DUMP_KEY_COLS).filter(_in_payload())
        )

    @cached_property
    def _tables(self) -> DataFrame:
        """The location of each table's last schema document, and its load position if it ``is_ranked``.

        The two dumps are merged by file name only, which keeps the column lists out of the aggregation.
        """

        def get_last_document(kind: str, *fields: str) -> Column:
            document = struct("line_no", "position", *fields)
            return F.max(when(col("dump_kind") == kind, document)).alias(kind)

        load_position_cols = [
            col(HIERARCHY_DUMP)[name].alias(name) for name in LOAD_POSITION_COLS
        ]
        return stage(
            self._documents_of(self.verdicts.filter("is_usable"))
            .groupBy(*VERSION_KEY_COLS, lower("file_name"))
            .agg(
                get_last_document(SCHEMA_DUMP, "dump_kind", "file_name"),
                get_last_document(HIERARCHY_DUMP, *LOAD_POSITION_COLS),
            )
            .filter(col(SCHEMA_DUMP).isNotNull())
            .select(
                *VERSION_KEY_COLS,
                f"{SCHEMA_DUMP}.*",
                col(HIERARCHY_DUMP).isNotNull().alias("is_ranked"),
                *load_position_cols,
            )
        )


def _in_payload() -> Column:
    return col("line_no").between(col("first_line_no"), col("last_line_no"))


def _build_error_rows(
    df: DataFrame,
    stage_name: str,
    reason: Column,
    *detail_cols: Column | str,
    is_fatal: Column | bool = True,
) -> DataFrame:
    error_cols = (
        lit(stage_name).alias("stage"),
        reason.alias("reason"),
        lit(is_fatal).alias("is_fatal"),
    )
    return df.select(*DUMP_KEY_COLS, *error_cols, *detail_cols)
