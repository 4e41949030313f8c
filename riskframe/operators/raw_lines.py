"""Parse CSV files ingested as ``(file_id, line_no, raw_line)`` rows, with one header per file.

Line 1 of a file is its header, and multiline records are not supported. Input may be a few huge
files or many small ones, so no operation collects a whole file's lines in one task.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from riskframe.functions import csv_text
from riskframe.functions.columns import project
from riskframe.functions.sql_text import array_of, quoted, text_literal
from riskframe.operators import ordering
from riskframe.operators.joins import lookup_join

LINE_KEY = ("file_id", "line_no")
ACCEPTED = "ok"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of text files as numbered lines, using each file's path as its ID.

    Large files are read in splits, and each split serves as one block for line numbering.
    """
    raw_df = spark.read.text(input_dir).selectExpr(
        "_metadata.file_path AS file_id",
        f"_metadata.file_block_start AS {ordering.BLOCK}",
        "monotonically_increasing_id() AS arrival",
        "value AS raw_line",
    )
    ordered = ordering.OrderedFrame(raw_df, by=("file_id",), order=(F.col("arrival"),))
    return ordered.running_sums({"line_no": "1L"}).rows.select(*LINE_KEY, "raw_line")


def head_lines(lines: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` data lines of each file, with a 1-based ``row_no``."""
    data_lines = lines.filter(f"line_no > 1 AND NOT {csv_text.is_blank('raw_line')}")
    pushdown_threshold = lines.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n_rows <= int(pushdown_threshold):
        # Spark pushes a limit this small down to each map task, before the window's shuffle.
        row_no = row_number().over(Window.partitionBy("file_id").orderBy("line_no"))
        numbered_df = data_lines.withColumn("row_no", row_no)
    else:
        span = ordering.step_span(lines, "line_no")
        ordered = ordering.order_by_step(data_lines, ["file_id"], "line_no", span)
        numbered_df = ordered.running_sums({"row_no": "1L"}).rows
    return numbered_df.filter(f"row_no <= {n_rows}").selectExpr(
        "file_id", "CAST(row_no AS INT) AS row_no", "line_no", "raw_line"
    )


def parse_lines(
    lines: DataFrame, schema: Mapping[str, str], required: str
) -> DataFrame:
    """Parse each data line using ``schema``, matching fields to the file's header by name.

    ``outcome`` is the first match among ``bad_quoting``, ``too_many_fields``, ``bad_number``,
    ``no_id`` (the ``required`` field is missing) and ``ok``. Unless it is ``ok``, all fields are
    null. ``raw_line`` is retained for debugging rejected records.
    """
    keep = [*LINE_KEY, "raw_line"]
    records_df = lookup_join(
        _parse_records(lines), _resolve_field_positions(lines, list(schema)), "file_id"
    )
    format_error_expr = """
        CASE WHEN fields IS NULL THEN 'bad_quoting'
             WHEN size(fields) > coalesce(width, 0) THEN 'too_many_fields' END
    """
    field_exprs = {f"_text_{i}": f"get(fields, slots[{i}])" for i in range(len(schema))}
    fields_df = project(records_df, keep, {"_shape": format_error_expr, **field_exprs})
    for clean in (csv_text.unquoted, csv_text.null_if_missing):
        fields_df = project(
            fields_df, [*keep, "_shape"], {col: clean(col) for col in field_exprs}
        )

    source_cols = dict(zip(schema, field_exprs, strict=True))
    cast_exprs = {
        name: csv_text.parsed_as(source_cols[name], dtype)
        for name, dtype in schema.items()
    }
    has_cast_error = " OR ".join(
        f"({col} IS NOT NULL AND {quoted(name)} IS NULL)"
        for name, col in source_cols.items()
    )
    outcome_expr = f"""
        CASE WHEN _shape IS NOT NULL THEN _shape
             WHEN {has_cast_error} THEN 'bad_number'
             WHEN {quoted(required)} IS NULL THEN 'no_id'
             ELSE '{ACCEPTED}' END
    """
    validated_df = project(fields_df, fields_df.columns, cast_exprs).selectExpr(
        "*", f"{outcome_expr} AS outcome"
    )
    output_exprs = {
        name: f"IF(outcome = '{ACCEPTED}', {quoted(name)}, NULL)" for name in schema
    }
    return project(validated_df, [*keep, "outcome"], output_exprs)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (``bigint``, ``double`` or ``string``) for each field of each file.

    Uses all lines except those that are blank, badly quoted or have too many fields. Lines are
    pre-aggregated by field count, so only aggregates are joined to the headers.
    """
    cells_df = (
        _parse_records(lines)
        .selectExpr(
            "file_id", "size(fields) AS n_fields", "posexplode(fields) AS (slot, text)"
        )
        .withColumn("text", expr(csv_text.unquoted("text")))
        .withColumn("text", expr(csv_text.null_if_missing("text")))
    )
    partial_stats_df = cells_df.groupBy("file_id", "n_fields", "slot").agg(
        expr("count(1) AS n_lines"),
        expr("count(text) AS n_values"),
        expr(f"max({csv_text.breadth('text')}) AS breadth"),
    )
    header_fields_df = _parse_headers(lines).selectExpr(
        "file_id", "size(names) AS width", "posexplode(names) AS (slot, column_name)"
    )
    valid_filter = "FILTER (WHERE n_fields <= width)"
    field_stats_df = (
        header_fields_df.join(partial_stats_df, ["file_id", "slot"], "left")
        .groupBy("file_id", "slot", "column_name")
        .agg(
            expr(f"coalesce(sum(n_lines) {valid_filter}, 0) AS n_lines"),
            expr(f"coalesce(sum(n_values) {valid_filter}, 0) AS n_values"),
            expr(f"max(breadth) {valid_filter} AS breadth"),
        )
        # Every line has a first field, so the maximum per-field count is the file's row count.
        .withColumn("n_rows", F.max("n_lines").over(Window.partitionBy("file_id")))
    )
    data_type = csv_text.narrowest_type("breadth", "n_values = n_rows")
    return field_stats_df.selectExpr(
        "file_id",
        "slot + 1 AS field_no",
        "column_name",
        f"{data_type} AS data_type",
        "n_rows",
        "n_rows - n_values AS n_missing",
    )


def _split_lines(lines: DataFrame) -> DataFrame:
    non_blank_df = lines.filter(f"NOT {csv_text.is_blank('raw_line')}")
    return non_blank_df.selectExpr(
        "*", f"{csv_text.split_fields('raw_line')} AS fields"
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    return _split_lines(lines.filter("line_no != 1"))


def _parse_headers(lines: DataFrame) -> DataFrame:
    valid_df = _split_lines(lines.filter("line_no = 1")).filter("fields IS NOT NULL")
    names_expr = f"transform(fields, field -> {csv_text.unquoted('field')})"
    return project(valid_df, ["file_id"], {"names": names_expr})


def _resolve_field_positions(lines: DataFrame, field_names: list[str]) -> DataFrame:
    """Return each file's header ``width`` and the index of each requested field (-1 if absent)."""
    normalized_name = (
        f"translate(trim(name), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    headers_df = _parse_headers(lines).withColumn(
        "names", expr(f"transform(names, name -> {normalized_name})")
    )
    positions = (
        f"array_position(names, {text_literal(name.lower())}) - 1"
        for name in field_names
    )
    return project(
        headers_df,
        ["file_id"],
        {"width": "size(names)", "slots": array_of(positions, "int")},
    )
