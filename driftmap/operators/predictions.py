"""Models trained on catalog metadata to predict foreign keys and table changes.

Entire databases are held out to avoid data leakage, since versions of one database are near-duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    log2,
    lower,
    size,
    try_element_at,
    when,
)

from driftmap.functions.names import split_identifier
from driftmap.operators.catalog import columns_in_scope, flag_primary_keys
from driftmap.operators.export import EVERYTHING, CatalogExport
from driftmap.operators.relational import join_lookup
from driftmap.operators.versions import build_version_sequence
from driftmap.schemas import (
    COLUMN_JOIN_KEYS,
    TABLE_JOIN_KEYS,
    COLUMN_KEY_COLS,
    TABLE_KEY_COLS,
    VERSION_KEY_COLS,
)
from driftmap.scratch import stage

# Databases whose id is a multiple of this value are scored but excluded from training.
HOLD_OUT_EVERY = 5

# Features are hashed into a fixed-size vector, so the model does not grow with the vocabulary across databases.
NUM_FEATURES = 1 << 12
TRAINING_ITERATIONS = 20
REGULARIZATION = 0.001


def score_foreign_keys(export: CatalogExport) -> DataFrame:
    """Score each column by its likelihood of being a foreign key.

    Declared foreign keys are used only for the ``is_declared`` label. A high score on an undeclared column
    suggests a dependency that the load order does not account for.
    """
    indexed_columns = export.distinct("sys_index_columns", *COLUMN_JOIN_KEYS)
    declared_fks = export.foreign_key_columns.select(*COLUMN_JOIN_KEYS).distinct()
    tables = export.tables.select(
        *TABLE_KEY_COLS, array_join(split_identifier("table_name"), "").alias("subject")
    )
    words = col("words")
    stem = array_join(F.slice(words, 1, greatest(size(words) - 1, lit(0))), "")
    last_word = try_element_at(words, lit(-1))
    features = {
        "first_word": try_element_at(words, lit(1)),
        "last_word": last_word,
        "last_word_in_key": concat_ws(
            " ", last_word, "is_unique", stem.isin("", col("subject"))
        ),
        "word_count": least(size(words), lit(5)),
        "type": col("user_type_id"),
        "position": floor(log2("column_id") * 2),
        "nullable": col("is_nullable"),
        "indexing": concat_ws(" ", "is_unique", "is_indexed"),
    }
    examples = (
        columns_in_scope(export.relation("sys_columns"), tables, EVERYTHING)
        .transform(flag_primary_keys, export)
        .join(
            indexed_columns.withColumn("is_indexed", lit(True)), COLUMN_KEY_COLS, "left"
        )
        .join(
            declared_fks.withColumn("is_declared", lit(True)), COLUMN_KEY_COLS, "left"
        )
        .withColumn("words", split_identifier("column_name"))
        .select(
            *COLUMN_KEY_COLS,
            _is_held_out(),
            col("is_declared").isNotNull().alias("is_declared"),
            *[value.cast("string").alias(name) for name, value in features.items()],
        )
    )
    return fit_and_score(examples, list(features), "is_declared", "score")


def predict_table_change_risk(export: CatalogExport) -> DataFrame:
    """Score each table by its probability of being altered or dropped in the next version.

    The label is ``changed_next``, which is null for a database's latest version. Features use only the
    current and earlier versions.
    """
    window = Window.partitionBy("database_id", "object_id").orderBy("version_no")
    modify_date = col("modify_date")
    is_unchanged_next = (lead("version_no").over(window) == col("next_version_no")) & (
        lead(modify_date).over(window) == modify_date
    )
    sys_tables = export.relation("sys_tables")
    # The export has no timestamp, so approximate it with the latest modification time.
    export_times = sys_tables.groupBy(*VERSION_KEY_COLS).agg(
        F.max("modify_date").alias("clock")
    )
    column_counts = export.columns.groupBy(*TABLE_JOIN_KEYS).agg(
        count("*").alias("columns")
    )

    def log_days_since(date_col: str) -> Column:
        return log1p(greatest(datediff("clock", date_col), lit(0)))

    change_count = count_if("was_changed").over(window)
    features = {
        "schema": lower("schema_name"),
        "width": log1p(coalesce("columns", lit(0))),
        "age": log_days_since("create_date"),
        "idle": log_days_since("modify_date"),
        "idle_band": floor(log_days_since("modify_date")).cast("string"),
        "changed_versions": log1p(change_count),
        "quiet_versions": log1p(count("was_changed").over(window) - change_count),
    }
    examples = (
        export.tables.join(column_counts, TABLE_KEY_COLS, "left")
        .transform(
            join_lookup,
            build_version_sequence(sys_tables).join(export_times, VERSION_KEY_COLS),
            VERSION_KEY_COLS,
        )
        .withColumn("was_changed", lag(modify_date).over(window) != modify_date)
        .select(
            *TABLE_KEY_COLS,
            _is_held_out(),
            when(
                col("next_version_no").isNotNull(), ~is_unchanged_next.eqNullSafe(True)
            ).alias("changed_next"),
            *[value.alias(name) for name, value in features.items()],
        )
    )
    return fit_and_score(examples, list(features), "changed_next", "risk")


def fit_and_score(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Fit a logistic regression to the labelled rows that are not held out, and score all rows.

    String features are treated as categorical and numeric features as continuous. If the training data
    does not contain both classes, every row scores 0.5.
    """
    examples = stage(examples)
    # Aggregate duplicate examples into weighted rows so each training iteration scans far less data.
    training_df = stage(
        examples.filter(~col("is_held_out") & col(label_col).isNotNull())
        .groupBy(*feature_cols, col(label_col).cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    passthrough_cols = [name for name in examples.columns if name not in feature_cols]
    if training_df.select("label").distinct().count() < 2:
        return examples.select(*passthrough_cols, lit(0.5).alias(score_col))
    hasher = FeatureHasher(
        numFeatures=NUM_FEATURES, inputCols=list(feature_cols), outputCol="features"
    )
    estimator = LogisticRegression(
        maxIter=TRAINING_ITERATIONS, regParam=REGULARIZATION, weightCol="weight"
    )
    model = estimator.fit(hasher.transform(training_df))
    # Clear the training summary: it references the session, which is not serializable after observing metrics.
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    predictions = model.transform(hasher.transform(examples))
    return predictions.select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias(score_col)
    )


def _is_held_out() -> Column:
    return (col("database_id") % HOLD_OUT_EVERY == 0).alias("is_held_out")
