"""Application ingestion: parse raw CSV files and union the train and test tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import raw_lines
from riskframe.plans.csv_exchange import load_raw_applications
from riskframe.plans.matrices import write_apart
from riskframe.plans.recipe import read_applications
from riskframe.queries import sql_parts as sql
from riskframe.sources.schemas import RAW_APPLICATION_FIELDS
from riskframe.sources.scratch import create_scratch_folder
from riskframe.sources.tables import read_table

DRY_RUN_ROWS = 50


def parse_application_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw application files with differing headers and return each line's parse outcome."""
    lines = read_table(spark, data_dir, "application_csv")
    return load_raw_applications(
        lines, output_dir or create_scratch_folder(spark, "intake")
    )


def infer_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's schema from all its lines, treating string columns as categorical."""
    return raw_lines.infer_types(read_table(spark, data_dir, "application_csv"))


def head_rows_per_file(
    spark: SparkSession, data_dir: str, n_rows: int = DRY_RUN_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` data lines of each raw file, for a quick, repeatable dry run."""
    return raw_lines.head_lines(read_table(spark, data_dir, "application_csv"), n_rows)


def stack_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union labelled and unlabelled applications, flagging each row's source with ``is_train``.

    The union is split back into its two tables, which are written and read back.
    """
    applications = read_applications(spark, data_dir)
    return write_apart(
        applications, output_dir or create_scratch_folder(spark, "applications")
    )


# SQL equivalents of the queries above.

_SPLIT_FIELDS_CTE = r"""
    WITH split AS (
        SELECT file_id, line_no,
            CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
                 THEN [IF(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN
                       regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
            END AS fields
        FROM application_csv WHERE trim(raw_line, ' ') <> ''),
    headers AS (SELECT file_id, fields AS names FROM split WHERE line_no = 1),
    records AS (
        SELECT file_id, line_no, names,
            [IF(f IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null'), NULL, f)
             FOR f IN fields] AS fields
        FROM split LEFT JOIN headers USING (file_id) WHERE line_no <> 1)
"""

_TYPE_PATTERNS = {
    "string": "(?s).*",
    "int": " *[+-]?[0-9]+ *",
    "bigint": " *[+-]?[0-9]+ *",
    "double": r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
}


def _parse_field_sql(expr: str, dtype: str) -> str:
    return f"IF(regexp_full_match({expr}, '{_TYPE_PATTERNS[dtype]}'), try_cast({expr} AS {dtype}), NULL)"


_PARSED_FIELDS = [
    f"{_parse_field_sql(f'raw_{name}', dtype)} AS {name}"
    for name, dtype in RAW_APPLICATION_FIELDS.items()
]

PARSED_APPLICATION_FILES_SQL = f"""
    {_SPLIT_FIELDS_CTE},
    texts AS (
        SELECT *, [lower(trim(n, ' ')) FOR n IN names] AS folded,
            {sql.expand_template("fields[list_position(folded, '@')] AS raw_@", RAW_APPLICATION_FIELDS)}
        FROM records),
    checked AS (
        SELECT *,
            {", ".join(_PARSED_FIELDS)},
            CASE WHEN fields IS NULL THEN 'bad_quoting'
                 WHEN len(fields) > coalesce(len(names), 0) THEN 'too_many_fields'
                 WHEN {sql.expand_template("raw_@ IS NOT NULL AND @ IS NULL", RAW_APPLICATION_FIELDS, " OR ")}
                     THEN 'bad_number'
                 WHEN sk_id_curr IS NULL THEN 'no_id' ELSE 'ok' END AS outcome
        FROM texts)
    SELECT file_id, line_no, outcome,
        {sql.expand_template("IF(outcome = 'ok', @, NULL) AS @", RAW_APPLICATION_FIELDS)}
    FROM checked
"""

FILE_COLUMN_TYPES_SQL = f"""
    {_SPLIT_FIELDS_CTE},
    cells AS (
        SELECT file_id, field_no, column_name, line_no, fields[field_no] AS cell
        FROM (SELECT file_id, generate_subscripts(names, 1)::INT AS field_no,
                     unnest(names) AS column_name FROM headers)
        LEFT JOIN (FROM records WHERE len(fields) <= len(names)) USING (file_id))
    SELECT file_id, field_no, column_name,
        CASE WHEN count(cell) > 0 AND count({_parse_field_sql("cell", "bigint")}) = count(line_no)
                 THEN 'bigint'
             WHEN count({_parse_field_sql("cell", "double")}) = count(cell) THEN 'double'
             ELSE 'string' END AS data_type,
        count(line_no) AS n_rows, count(line_no) - count(cell) AS n_missing
    FROM cells GROUP BY ALL
"""

HEAD_ROWS_PER_FILE_SQL = f"""
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no)::INT AS row_no,
           line_no, raw_line
    FROM application_csv WHERE line_no > 1 AND trim(raw_line, ' ') <> ''
    QUALIFY row_no <= {DRY_RUN_ROWS}
"""

STACKED_APPLICATIONS_SQL = f"SELECT * FROM {sql.APPLICATIONS}"
