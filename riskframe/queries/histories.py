"""Standalone history rollups: per applicant, per loan, point-in-time and over retail orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from riskframe.functions.columns import level_of, project, categorical_columns
from riskframe.operators import rollups
from riskframe.operators.dictionary import Dictionary
from riskframe.operators.joins import join_rollup
from riskframe.operators.rollups import (
    Measure,
    PartialAggregate,
    Rollup,
    aggregate_history,
)
from riskframe.plans import recipe
from riskframe.plans.recipe import (
    ROW_ID_COLUMN,
    MONTH_COLUMN,
    ROW_KEY,
    STATUS_COLUMN,
    build_applicant_rollup,
    read_applications,
)
from riskframe.queries import sql_parts as sql
from riskframe.sources.schemas import APPLICANT_KEY, LOAN_KEY
from riskframe.sources.tables import read_table, read_tables

CUTOFF_MONTHS = (0, -6, -12, -24)
CUTOFF_NUMERIC_COLUMNS = ("amt_balance", "amt_payment_current", "sk_dpd")


def previous_count_and_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every applicant with the count and total credit of their previous applications."""
    previous = read_table(spark, data_dir, "previous_application")
    totals = build_applicant_rollup(*recipe.PREVIOUS_TOTALS).apply(previous)
    return join_rollup(
        read_applications(spark, data_dir).select(*ROW_KEY), totals, APPLICANT_KEY
    )


def previous_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric column of previous applications, per applicant."""
    previous = read_table(spark, data_dir, "previous_application")
    return build_applicant_rollup(*recipe.mean_measures(previous)).apply(previous)


def previous_category_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of each categorical column of previous applications, per applicant."""
    previous = read_table(spark, data_dir, "previous_application")
    return aggregate_history(
        previous, APPLICANT_KEY, [], modes=categorical_columns(previous)
    )


def card_recency_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency-weighted mean of each numeric credit card column, per applicant."""
    cards = read_table(spark, data_dir, "credit_card_balance")
    return build_applicant_rollup(
        *recipe.recency_weighted_measures(recipe.get_measure_columns(cards))
    ).apply(cards)


def card_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's latest credit card snapshot, with all columns unchanged."""
    cards = read_table(spark, data_dir, "credit_card_balance")
    return rollups.get_latest_rows(cards, APPLICANT_KEY, MONTH_COLUMN, [ROW_ID_COLUMN])


def bureau_enriched_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join credit bureau means to every application, suffixing only conflicting column names."""
    bureau = read_table(spark, data_dir, "bureau")
    means = build_applicant_rollup(*recipe.mean_measures(bureau)).apply(bureau)
    return join_rollup(
        read_applications(spark, data_dir), means, APPLICANT_KEY, "_bavg"
    )


def pos_recency_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency-weighted means of POS/cash loan term, instalments left and days past due."""
    snapshots = read_table(spark, data_dir, "pos_cash_balance")
    return build_applicant_rollup(
        *recipe.recency_weighted_measures(recipe.POS_NUMERIC_COLUMNS)
    ).apply(snapshots)


def pos_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every applicant with the month and status of their latest POS/cash loan snapshot."""
    rollup = build_applicant_rollup(
        recipe.latest_snapshot(MONTH_COLUMN), recipe.latest_snapshot(STATUS_COLUMN)
    )
    latest = rollup.apply(read_table(spark, data_dir, "pos_cash_balance"))
    return join_rollup(
        read_applications(spark, data_dir).select(*ROW_KEY), latest, APPLICANT_KEY
    )


def installment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric payment column per applicant, tolerating skewed accounts."""
    payments = read_table(spark, data_dir, "installments_payments")
    return build_applicant_rollup(*recipe.mean_measures(payments)).apply(payments)


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly credit bureau reports per applicant, joining on the credit ID.

    Reports are pre-aggregated by credit and status, which keeps the join small and avoids skew
    from credits with many reports.
    """
    credit_key = "sk_id_bureau"
    status_column = "usual_status"
    bureau, balances = read_tables(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    credit_applicants = bureau.groupBy(credit_key).agg(
        F.max(APPLICANT_KEY).alias(APPLICANT_KEY)
    )
    reports = project(
        balances, [credit_key, MONTH_COLUMN], {status_column: level_of("status")}
    )
    status_counts = reports.groupBy(credit_key, status_column).agg(
        count("*").alias("n"), F.max(MONTH_COLUMN).alias(MONTH_COLUMN)
    )
    measures = [
        rollups.distinct_count(credit_key, "n_credits"),
        Measure("n_reports", (PartialAggregate("sum", "n"),)),
        rollups.latest(MONTH_COLUMN, MONTH_COLUMN, [], "latest_month"),
        rollups.latest(
            status_column, MONTH_COLUMN, [credit_key, status_column], "latest_status"
        ),
    ]
    dictionary = Dictionary.fit(reports, [status_column])
    features = aggregate_history(
        status_counts.join(credit_applicants, credit_key),
        APPLICANT_KEY,
        measures,
        [status_column],
        "n",
        dictionary,
    )
    count_columns = ["n_credits", "n_reports"]
    latest_columns = ["latest_month", "latest_status"]
    return features.select(
        APPLICANT_KEY, *count_columns, status_column, *latest_columns
    )


def loan_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per previous loan from its payments and snapshots."""
    measures_by_table = {
        "installments_payments": [
            rollups.row_count("n_payments"),
            rollups.total("amt_payment", "total_paid"),
            rollups.mean("amt_payment", "mean_paid"),
        ],
        "pos_cash_balance": [
            rollups.recency_weighted_mean("sk_dpd", MONTH_COLUMN, "pos_dpd"),
            recipe.latest_snapshot(STATUS_COLUMN, "pos_status"),
        ],
        "credit_card_balance": [
            rollups.recency_weighted_mean("sk_dpd", MONTH_COLUMN, "card_dpd"),
            recipe.latest_snapshot(STATUS_COLUMN, "card_status"),
        ],
    }
    loans = read_table(spark, data_dir, "previous_application").select(
        LOAN_KEY, APPLICANT_KEY
    )
    for table, measures in measures_by_table.items():
        history = read_table(spark, data_dir, table)
        loans = join_rollup(
            loans, Rollup([LOAN_KEY], measures).apply(history), LOAN_KEY
        )
    return loans


def card_features_at_cutoffs(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = CUTOFF_MONTHS
) -> DataFrame:
    """Compute point-in-time card features at each cutoff month, for leakage-free training sets."""
    snapshots = read_table(spark, data_dir, "credit_card_balance")
    cards = rollups.expand_by_cutoffs(snapshots, MONTH_COLUMN, cutoffs)
    measures = [
        rollups.row_count("n_rows"),
        *(
            rollups.recency_weighted_mean(name, MONTH_COLUMN, skip_nulls=True)
            for name in CUTOFF_NUMERIC_COLUMNS
        ),
        recipe.latest_snapshot(STATUS_COLUMN, "latest_status"),
    ]
    return Rollup([APPLICANT_KEY, "cutoff"], measures).apply(cards)


def customer_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate retail orders per customer, with offsets relative to the table's latest month."""
    orders = read_table(spark, data_dir, "orders").selectExpr(
        "o_custkey AS c_custkey",
        "o_orderkey",
        "o_orderstatus",
        "o_totalprice",
        "o_orderpriority AS usual_priority",
        "12 * year(o_orderdate) + month(o_orderdate) AS month",
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', o_orderdate) AS instant",
    )
    latest_month = orders.agg(F.max("month")).scalar()
    orders_with_offset = orders.withColumn("offset", col("month") - latest_month - 1)
    measures = [
        rollups.row_count("n_orders"),
        rollups.total("o_totalprice", "total_price"),
        rollups.mean("o_totalprice", "mean_price"),
        rollups.recency_weighted_mean("o_totalprice", "offset", "recent_price"),
        rollups.latest("o_orderstatus", "instant", ["o_orderkey"], "latest_status"),
    ]
    key = "c_custkey"
    features = aggregate_history(
        orders_with_offset, key, measures, modes=["usual_priority"]
    )
    customers = join_rollup(
        read_table(spark, data_dir, "customer").select(key), features, key
    )
    return customers.select(*customers.columns[:-2], "usual_priority", "latest_status")


# SQL equivalents of the queries above.


def _per_applicant_sql(table: str, aggregate: str, columns: Sequence[str] = ()) -> str:
    return f"""
        SELECT sk_id_curr, {sql.expand_template(f"{aggregate} AS @", columns or sql.get_numeric_columns(table))}
        FROM {table} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
    """


PREVIOUS_COUNT_AND_TOTAL_SQL = f"""
    SELECT sk_id_curr, is_train, prev_app_count, total_prev_loan_amt
    FROM {sql.APPLICATIONS} LEFT JOIN (
        SELECT sk_id_curr, count(*) AS prev_app_count,
               coalesce(sum(amt_credit), 0) AS total_prev_loan_amt
        FROM previous_application GROUP BY sk_id_curr) USING (sk_id_curr)
"""

PREVIOUS_NUMERIC_MEANS_SQL = _per_applicant_sql("previous_application", "avg(@)")

PREVIOUS_CATEGORY_MODES_SQL = sql.modes(
    f"""SELECT sk_id_curr, {sql.expand_template(f"{sql.CATEGORY} AS @", sql.get_text_columns("previous_application"))}
        FROM previous_application""",
    "sk_id_curr",
    sql.get_text_columns("previous_application"),
)

CARD_RECENCY_MEANS_SQL = _per_applicant_sql(
    "credit_card_balance", sql.RECENCY_WEIGHTED_MEAN
)

CARD_LATEST_SNAPSHOT_SQL = f"""
    SELECT sk_id_curr, * EXCLUDE (sk_id_curr) FROM ({sql.latest_snapshots("credit_card_balance")})
"""

BUREAU_MEANS_SQL = _per_applicant_sql("bureau", "avg(@)")

BUREAU_ENRICHED_APPLICATIONS_SQL = f"""
    SELECT * FROM {sql.APPLICATIONS} LEFT JOIN (
        SELECT * RENAME (amt_annuity AS amt_annuity_bavg) FROM ({BUREAU_MEANS_SQL})
    ) USING (sk_id_curr)
"""

POS_RECENCY_MEANS_SQL = _per_applicant_sql(
    "pos_cash_balance", sql.RECENCY_WEIGHTED_MEAN, recipe.POS_NUMERIC_COLUMNS
)

POS_LATEST_STATUS_SQL = f"""
    SELECT sk_id_curr, is_train, months_balance, name_contract_status
    FROM {sql.APPLICATIONS}
    LEFT JOIN ({sql.latest_snapshots("pos_cash_balance")}) USING (sk_id_curr)
"""

INSTALLMENT_MEANS_SQL = _per_applicant_sql("installments_payments", "avg(@)")

BUREAU_BALANCE_FEATURES_SQL = f"""
    WITH reports AS (
        SELECT sk_id_curr, sk_id_bureau, months_balance, coalesce(status, 'NULL') AS usual_status
        FROM bureau_balance
        JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) USING (sk_id_bureau))
    SELECT sk_id_curr, n_credits, n_reports, usual_status, latest_month, latest_status
    FROM (
        SELECT sk_id_curr, count(DISTINCT sk_id_bureau) AS n_credits, count(*) AS n_reports,
               max(months_balance) AS latest_month,
               first(usual_status ORDER BY months_balance DESC, sk_id_bureau, usual_status)
                   FILTER (months_balance IS NOT NULL) AS latest_status
        FROM reports GROUP BY sk_id_curr)
    JOIN ({sql.modes("FROM reports", "sk_id_curr", ["usual_status"])}) USING (sk_id_curr)
"""

LOAN_LEVEL_FEATURES_SQL = f"""
    SELECT sk_id_prev, loans.sk_id_curr, n_payments, total_paid, mean_paid,
           pos_dpd, pos.name_contract_status AS pos_status,
           card_dpd, card.name_contract_status AS card_status
    FROM previous_application AS loans
    LEFT JOIN (
        SELECT sk_id_prev, count(*) AS n_payments, coalesce(sum(amt_payment), 0) AS total_paid,
               avg(amt_payment) AS mean_paid
        FROM installments_payments GROUP BY sk_id_prev) USING (sk_id_prev)
    LEFT JOIN (
        SELECT sk_id_prev, {sql.expand_template(sql.RECENCY_WEIGHTED_MEAN, ["sk_dpd"])} AS pos_dpd
        FROM pos_cash_balance GROUP BY sk_id_prev) USING (sk_id_prev)
    LEFT JOIN (
        SELECT sk_id_prev, {sql.expand_template(sql.RECENCY_WEIGHTED_MEAN, ["sk_dpd"])} AS card_dpd
        FROM credit_card_balance GROUP BY sk_id_prev) USING (sk_id_prev)
    LEFT JOIN ({sql.latest_snapshots("pos_cash_balance", LOAN_KEY)}) AS pos USING (sk_id_prev)
    LEFT JOIN ({sql.latest_snapshots("credit_card_balance", LOAN_KEY)}) AS card USING (sk_id_prev)
"""

CARD_FEATURES_AT_CUTOFFS_SQL = f"""
    SELECT sk_id_curr, cutoff, count(*) AS n_rows,
           {sql.expand_template("weighted_avg(@, 1 / (cutoff - months_balance)) AS @", CUTOFF_NUMERIC_COLUMNS)},
           first(name_contract_status ORDER BY months_balance DESC, row_id) AS latest_status
    FROM (SELECT *, unnest({list(CUTOFF_MONTHS)}) AS cutoff FROM credit_card_balance)
    WHERE sk_id_curr IS NOT NULL AND months_balance < cutoff GROUP BY sk_id_curr, cutoff
"""

CUSTOMER_ORDER_FEATURES_SQL = f"""
    WITH aged AS (
        SELECT *, o_custkey AS c_custkey, coalesce(o_orderpriority, 'NULL') AS usual_priority,
               1 + date_diff('month', o_orderdate, max(o_orderdate) OVER ()) AS age
        FROM orders)
    SELECT c_custkey, n_orders, total_price, mean_price, recent_price, usual_priority, latest_status
    FROM customer
    LEFT JOIN (
        SELECT c_custkey, count(*) AS n_orders, coalesce(sum(o_totalprice), 0) AS total_price,
               avg(o_totalprice) AS mean_price,
               CASE WHEN count(o_totalprice / age) = count(*)
                    THEN sum(o_totalprice / age) / sum(1 / age) END AS recent_price,
               first(o_orderstatus ORDER BY o_orderdate DESC, o_orderkey)
                   FILTER (o_orderdate IS NOT NULL) AS latest_status
        FROM aged GROUP BY c_custkey) USING (c_custkey)
    LEFT JOIN ({sql.modes("FROM aged", "c_custkey", ["usual_priority"])}) USING (c_custkey)
"""
