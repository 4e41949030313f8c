"""Label encoding and one-hot encoding of categorical columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import project, categorical_columns
from riskframe.operators.assembly import assemble
from riskframe.operators.dictionary import Dictionary, index_levels
from riskframe.operators.one_hot import OneHot
from riskframe.operators.reshape import melt_levels, split_by_origin
from riskframe.plans.recipe import ROW_KEY, read_applications
from riskframe.queries import sql_parts as sql
from riskframe.sources.schemas import APPLICANT_KEY, LABEL, declared_types
from riskframe.sources.scratch import create_scratch_folder
from riskframe.sources.tables import read_table, write_table


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a dictionary for all categorical application columns, of any cardinality."""
    return _save_dictionary(read_applications(spark, data_dir), output_dir)


def label_encode_previous(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode previous applications and save the dictionary needed to decode them."""
    previous = read_table(spark, data_dir, "previous_application")
    dictionary = Dictionary.fit(previous, categorical_columns(previous))
    _write_dictionary_entries(dictionary.entries(spark), output_dir)
    return dictionary.encode(previous)


def encode_with_saved_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a dictionary fitted on the training applications and encode the test set with it.

    Unseen categories map to one extra code.
    """
    entries = _save_dictionary(
        read_table(spark, data_dir, "application_train"), output_dir
    )
    test_df = read_table(spark, data_dir, "application_test")
    dictionary = Dictionary.from_entries(entries, categorical_columns(test_df))
    return dictionary.encode(test_df.select(APPLICANT_KEY, *dictionary.columns))


def one_hot_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode categorical application columns, skipping those with over 100 categories.

    The indicator names, in array order, are in the column's metadata under ``names``.
    """
    applications = read_applications(spark, data_dir)
    encoder = OneHot.fit(applications, categorical_columns(applications))
    encoded = project(applications, ROW_KEY, {"indicators": encoder.indicators()})
    return encoded.withMetadata("indicators", {"names": encoder.names})


def assemble_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the training set: feature array, categorical indices, one-hot label, class weight."""
    applications = read_applications(spark, data_dir)
    dictionary = Dictionary.fit(applications, categorical_columns(applications))
    train_df, _ = split_by_origin(applications, LABEL)
    return assemble(
        dictionary.encode(train_df), APPLICANT_KEY, LABEL, dictionary.columns
    )


def _save_dictionary(df: DataFrame, output_dir: str | None) -> DataFrame:
    entries = index_levels(melt_levels(df, categorical_columns(df)))
    return _write_dictionary_entries(entries, output_dir)


def _write_dictionary_entries(entries: DataFrame, output_dir: str | None) -> DataFrame:
    output_dir = output_dir or create_scratch_folder(entries.sparkSession, "codes")
    return write_table(entries, output_dir, "dictionary")


# DuckDB reference SQL for the queries above.

CATEGORY_DICTIONARY_SQL = sql.union(
    f"""SELECT DISTINCT '@' AS column_name, {sql.CATEGORY} AS category, {sql.CATEGORY_CODE} AS code
        FROM {sql.APPLICATIONS}""",
    sql.APPLICATION_TEXT_COLUMNS,
)

ENCODED_PREVIOUS_SQL = f"""
    SELECT * REPLACE ({sql.expand_template(f"{sql.CATEGORY_CODE} AS @", sql.get_text_columns("previous_application"))})
    FROM previous_application
"""

_SAVED_CODE_TEMPLATE = f"""coalesce(
    (SELECT min(code) FROM (SELECT {sql.CATEGORY} AS level, {sql.CATEGORY_CODE} AS code FROM application_train)
     WHERE level = coalesce(new.@, 'NULL')),
    (SELECT count(DISTINCT {sql.CATEGORY}) FROM application_train))::INT AS @
"""

ENCODED_WITH_SAVED_DICTIONARY_SQL = f"""
    SELECT sk_id_curr, {sql.expand_template(_SAVED_CODE_TEMPLATE, sql.APPLICATION_TEXT_COLUMNS)} FROM application_test AS new
"""

_CODE_AND_CARDINALITY_TEMPLATE = (
    f"{sql.CATEGORY_CODE} AS @, count(DISTINCT {sql.CATEGORY}) OVER () AS n_@"
)

_ONE_HOT_TEMPLATE = "[(code = @)::INT FOR code IN range(IF(n_@ <= 100, n_@, 0))]"

ONE_HOT_APPLICATIONS_SQL = f"""
    SELECT sk_id_curr, is_train,
           {sql.expand_template(_ONE_HOT_TEMPLATE, sql.APPLICATION_TEXT_COLUMNS, " || ")} AS indicators
    FROM (SELECT sk_id_curr, is_train, {sql.expand_template(_CODE_AND_CARDINALITY_TEMPLATE, sql.APPLICATION_TEXT_COLUMNS)}
          FROM {sql.APPLICATIONS})
"""

_TEXT_FEATURE_INDICES = [
    index
    for index, dtype in enumerate(
        list(declared_types("application_train").values())[2:]
    )
    if dtype == "string"
]

TRAINING_SET_SQL = f"""
    SELECT sk_id_curr, target, [1 - target, target]::DOUBLE[] AS label_pair,
           IF(target = 1, 2, 1)::DOUBLE AS weight,
           [*COLUMNS(* EXCLUDE (sk_id_curr, is_train, target))]::DOUBLE[] AS features,
           {_TEXT_FEATURE_INDICES} AS categorical_slots
    FROM (SELECT * REPLACE ({sql.expand_template(f"{sql.CATEGORY_CODE} AS @", sql.APPLICATION_TEXT_COLUMNS)})
          FROM {sql.APPLICATIONS})
    WHERE is_train
"""
