"""Track the dumps already reported to an output folder so that later runs can parse incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from driftmap.operators.dumps import DUMP_KINDS, ParsedDumps
from driftmap.operators.key_ranges import build_range_predicate, filter_by_keys
from driftmap.operators.versions import (
    filter_comparisons_by_versions,
    successive_comparisons,
)
from driftmap.schemas import DUMP_KEY_COLS, VERSION_KEY_COLS, VERSION_FIELDS
from driftmap.scratch import stage
from driftmap.sources.output import OutputFolder


class ReportedDumps:
    """The ``reported_dumps`` store, which tracks each dump's line count and whether its version was usable.

    Lines are immutable once received, so an unchanged line count means the dump is unchanged.
    """

    def __init__(self, output: OutputFolder):
        schema = (
            f"{VERSION_FIELDS}, dump_kind STRING, total_lines BIGINT, is_usable BOOLEAN"
        )
        self._store = output.store("reported_dumps", VERSION_KEY_COLS, schema)

    def new_lines(self, lines: DataFrame) -> DataFrame:
        """Return all lines of versions with a new or longer dump, detected without reading the line text."""
        dump_lines = lines.filter(col("dump_kind").isin(*DUMP_KINDS))
        line_counts = dump_lines.groupBy(*DUMP_KEY_COLS).agg(
            count_distinct("line_no").alias("total_lines")
        )
        changed_versions = stage(
            line_counts.join(
                self._store.read(), line_counts.columns, "left_anti"
            ).select(*VERSION_KEY_COLS)
        )
        return filter_by_keys(
            lines.filter(build_range_predicate(changed_versions)), changed_versions
        )

    def changed_comparisons(self, dumps: ParsedDumps) -> DataFrame:
        """Return comparisons that involve a newly parsed version or skip over a newly rejected one."""
        previous_versions = (
            self._store.read().filter("is_usable").select(*VERSION_KEY_COLS)
        )
        usable_versions = previous_versions.join(
            dumps.verdicts, VERSION_KEY_COLS, "left_anti"
        ).union(dumps.usable_versions())
        current_comparisons = stage(successive_comparisons(usable_versions))
        new_comparisons = current_comparisons.subtract(
            successive_comparisons(previous_versions)
        )
        return (
            filter_comparisons_by_versions(dumps.verdicts, current_comparisons)
            .union(new_comparisons)
            .distinct()
        )

    def record(self, dumps: ParsedDumps) -> None:
        """Mark dumps as reported. Call after their reports are committed so an interrupted run is reprocessed."""
        self._store.replace(
            dumps.verdicts.select(*DUMP_KEY_COLS, "total_lines", "is_usable")
        )
