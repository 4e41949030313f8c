"""SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Iterable

from riskframe.sources.schemas import declared_types


def get_text_columns(table: str) -> list[str]:
    """Return a table's string columns."""
    return [name for name, dtype in declared_types(table).items() if dtype == "string"]


def get_numeric_columns(table: str) -> list[str]:
    """Return a table's numeric columns, excluding the applicant key, label and row ID."""
    excluded = ("sk_id_curr", "target", "row_id", *get_text_columns(table))
    return [name for name in declared_types(table) if name not in excluded]


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    """Expand a query template for each name and combine the queries with ``UNION ALL``."""
    return expand_template(f"({template})", names, " UNION ALL ")


def latest_snapshots(table: str, key: str = "sk_id_curr") -> str:
    """Build SQL that selects the latest monthly snapshot per key."""
    return f"""
        SELECT * FROM {table} WHERE {key} IS NOT NULL AND months_balance IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY months_balance DESC, row_id) = 1
    """


def modes(subquery: str, key: str, columns: list[str]) -> str:
    """Build SQL for the mode of each column per key, breaking ties by the lowest value."""
    return f"""
        SELECT {key}, {expand_template("first(@ ORDER BY n_@ DESC, @) AS @", columns)}
        FROM (SELECT *, {expand_template(f"count(*) OVER (PARTITION BY {key}, @) AS n_@", columns)}
              FROM ({subquery}))
        WHERE {key} IS NOT NULL GROUP BY {key}
    """


def auc(subquery: str, by: str) -> str:
    """Build SQL for per-group class counts and rank-sum ROC AUC of ``score`` against ``target``."""
    return f"""
        SELECT {by}, count(score) FILTER (target = 1) AS n_pos,
               count(score) FILTER (target = 0) AS n_neg,
               (sum(mid_rank) FILTER (target = 1 AND score IS NOT NULL) - n_pos * (n_pos + 1) / 2)
                   / nullif(n_pos * n_neg, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score NULLS LAST)
                        + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank
              FROM ({subquery}))
        GROUP BY {by}
    """


def standardized_cells(
    fit_table: str,
    transform_table: str,
    key: str,
    numeric_columns: list[str],
    categorical_columns: list[str],
) -> str:
    """Build SQL that standardizes ``transform_table`` features using ``fit_table`` statistics."""
    return f"""
        WITH both_sides AS (
            SELECT true AS fits, * FROM {fit_table} UNION ALL BY NAME
            SELECT false AS fits, * FROM {transform_table}),
        levels AS (
            UNPIVOT (SELECT fits, {key}, {expand_template(f"{CATEGORY} AS @", categorical_columns)} FROM both_sides)
            ON {expand_template("@", categorical_columns)} INTO NAME source VALUE level),
        codes AS (
            SELECT *, row_number() OVER (PARTITION BY source ORDER BY level) - 1 AS code
            FROM (SELECT DISTINCT source, level FROM levels WHERE fits)
            QUALIFY count(*) OVER (PARTITION BY source) <= 100),
        cells AS (
            SELECT fits, {key}, source || '_' || code AS feature,
                   (levels.level = codes.level)::INT::DOUBLE AS value
            FROM levels JOIN codes USING (source)
            UNION ALL
            SELECT *
            FROM (SELECT fits, {key}, {expand_template("@::DOUBLE AS @", numeric_columns)} FROM both_sides)
            UNPIVOT INCLUDE NULLS (value FOR feature IN ({expand_template("@", numeric_columns)}))),
        moments AS (
            SELECT feature, avg(coalesce(value, 0)) AS mean,
                   stddev_pop(coalesce(value, 0)) AS spread
            FROM cells WHERE fits GROUP BY feature HAVING 5 * count(value) >= count(*))
        SELECT {key}, feature,
               (coalesce(value, 0) - mean) / coalesce(nullif(spread, 0), 1) AS scaled
        FROM cells JOIN moments USING (feature) WHERE NOT fits
    """


APPLICATIONS = """(
    SELECT sk_id_curr, true AS is_train, * EXCLUDE (sk_id_curr) FROM application_train
    UNION ALL BY NAME SELECT false AS is_train, * FROM application_test)"""
APPLICATION_TEXT_COLUMNS = get_text_columns("application_train")
APPLICATION_NUMERIC_COLUMNS = get_numeric_columns("application_train")

CATEGORY = "coalesce(@, 'NULL')"
CATEGORY_CODE = f"(dense_rank() OVER (ORDER BY {CATEGORY}) - 1)::INT"
RECENCY_WEIGHTED_MEAN = """
    CASE WHEN bool_and(@ IS NOT NULL AND coalesce(months_balance < 0, false))
         THEN sum(@ * (-1 / months_balance)) / sum(-1 / months_balance) END
"""
