"""Fleet-wide schema drift trends and anomaly scores computed from comparison log records."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log1p,
    lower,
    percentile_approx,
    regexp_extract_all,
    row_number,
    size,
    struct,
    trunc,
    try_divide,
    when,
)

from driftmap.functions.changes import ACTION_COUNTS, ADDED, CHANGED, DELETED, UNCHANGED
from driftmap.operators.comparison import HASH_ATTRIBUTE
from driftmap.operators.relational import union_all
from driftmap.operators.summaries import is_rank_shift
from driftmap.schemas import VERSION_KEY_COLS
from driftmap.scratch import stage

# Flag a release as anomalous when it is at least this many robust standard deviations above the median.
ANOMALY_SCORE_THRESHOLD = 3.5

# Release metrics, each mapped to its minimum standard deviation. This floor prevents every edit from
# being flagged in a fleet that rarely changes.
RELEASE_MEASURES = {
    "size": 0.5,
    "added_share": 0.02,
    "deleted_share": 0.02,
    "changed_share": 0.02,
}

# Estimate the standard deviation from this quantile, since most metrics are zero for most releases.
_SPREAD_QUANTILE = 0.9


def is_column_change() -> Column:
    """Check whether a record is a change to the column itself, not just to its table's load rank."""
    return (col("Action") != UNCHANGED) & ~is_rank_shift()


def attribute_frequency(records_df: DataFrame) -> DataFrame:
    """Count each attribute's changes (total and as the sole change) and the tables and databases affected."""
    changed_attributes = array_distinct(
        regexp_extract_all("ChangedColumns", lit(r"\[([^\]]*)\]"), 1)
    )
    other_attributes = array_except("listed", array("attribute", lit(HASH_ATTRIBUTE)))
    per_table_df = (
        records_df.filter(col("Action") == CHANGED)
        .withColumn("listed", changed_attributes)
        .withColumn("attribute", explode("listed"))
        .groupBy("attribute", "database_id", lower("schema_name"), lower("table_name"))
        .agg(
            count("*").alias("records"),
            count_if(size(other_attributes) == 0).alias("sole"),
        )
    )
    return per_table_df.groupBy("attribute").agg(
        F.sum("records").alias("record_count"),
        F.sum("sole").alias("sole_count"),
        count("*").alias("table_count"),
        count_distinct("database_id").alias("database_count"),
    )


def drift_by_server_and_month(
    table_counts_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Aggregate ``count_tables`` output by server and extraction month (null for unregistered versions)."""
    month_start = trunc(col("extracted_at").cast("date"), "month").alias("month_start")
    drifted_count = col("tables_added") + col("tables_deleted") + col("tables_changed")
    return (
        table_counts_df.join(registry_df, VERSION_KEY_COLS, "left")
        .groupBy("server_name", month_start)
        .agg(
            count("*").alias("log_count"),
            count_distinct("database_id").alias("database_count"),
            *[
                F.sum(count_col).alias(f"tables_{count_col}")
                for count_col in ACTION_COUNTS
            ],
        )
        .withColumn(
            "drift_share",
            try_divide(drifted_count, drifted_count + col("tables_unchanged")),
        )
    )


def rank_tables_by_churn(records_df: DataFrame, top_n: int) -> DataFrame:
    """Return each database's ``top_n`` tables, ranked by number of versions with changes, then edit count."""
    name_cols = [lower(name).alias(name) for name in ("schema_name", "table_name")]
    churn_df = (
        records_df.filter(is_column_change())
        .groupBy("database_id", *name_cols)
        .agg(
            count_distinct("version_no").alias("version_count"),
            count("*").alias("edit_count"),
            F.max("version_no").alias("last_version_no"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so even a large database shuffles few rows per task.
    churn_window = Window.partitionBy("database_id").orderBy(
        desc("version_count"), desc("edit_count"), "schema_name", "table_name"
    )
    rank = row_number().over(churn_window).alias("churn_rank")
    return churn_df.select("database_id", rank, *churn_df.columns[1:]).filter(
        col("churn_rank") <= top_n
    )


def score_release_anomalies(
    records_df: DataFrame,
    logs_df: DataFrame,
    threshold: float = ANOMALY_SCORE_THRESHOLD,
) -> DataFrame:
    """Score each log by how far its size or mix of edits exceeds the fleet baseline.

    ``size`` is the log-scaled edit count, and each share is the fraction of the log's columns with that
    edit type. The baseline uses medians and quantiles so that outliers do not mask each other.
    ``score`` is the largest robust z-score, floored at zero, and ``reason`` names the metric behind it.
    """
    releases_df = stage(_compute_release_metrics(records_df, logs_df))
    quantiles = [
        percentile_approx(metric, [0.5, _SPREAD_QUANTILE]).alias(metric)
        for metric in RELEASE_MEASURES
    ]
    baseline = releases_df.select(struct(*quantiles)).scalar()

    def score_metric(metric: str, min_stddev: float) -> Column:
        median = col("usual")[metric][0]
        upper_quantile = col("usual")[metric][1]
        robust_stddev = (upper_quantile - median) / NormalDist().inv_cdf(
            _SPREAD_QUANTILE
        )
        z_score = (col(metric) - median) / greatest(robust_stddev, lit(min_stddev))
        return struct(
            greatest(z_score, lit(0.0)).alias("score"), lit(metric).alias("reason")
        )

    is_anomaly = col("worst.score") >= threshold
    return (
        releases_df.withColumn("usual", baseline)
        .withColumn(
            "worst",
            greatest(
                *[
                    score_metric(*metric_spec)
                    for metric_spec in RELEASE_MEASURES.items()
                ]
            ),
        )
        .select(
            *VERSION_KEY_COLS,
            "column_count",
            "added",
            "deleted",
            "changed",
            "worst.score",
            is_anomaly.alias("is_unusual"),
            when(is_anomaly, col("worst.reason")).alias("reason"),
        )
    )


def _compute_release_metrics(records_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    edit_types = [action.lower() for action in (ADDED, DELETED, CHANGED)]
    edits_df = records_df.select(
        *VERSION_KEY_COLS,
        "Action",
        when(is_column_change(), lower("Action")).alias("edit"),
    )
    denominator = greatest("column_count", lit(1))
    return (
        union_all([edits_df, logs_df.select(*VERSION_KEY_COLS)])
        .groupBy(*VERSION_KEY_COLS)
        .agg(
            count("Action").alias("column_count"),
            log1p(count("edit")).alias("size"),
            *[
                count_if(col("edit") == edit_type).alias(edit_type)
                for edit_type in edit_types
            ],
        )
        .withColumns(
            {
                f"{edit_type}_share": col(edit_type) / denominator
                for edit_type in edit_types
            }
        )
    )
