"""Inject edge cases into a copy of the test data, within each table's constraints."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.sources.schemas import SCHEMAS

# Synthetic strings that expose bugs in quoting, escaping, trimming or sorting.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "null ",
    "N/A",
    "it's",
    'say "hi", twice',
    "back\\slash\\",
    "\\u0041",
    "${env:HOME}",
    "{0} {braces}",
    "`tick` -- /*",
    "#hash",
    "two\nlines",
    "é",
    "é",
    "～",
    "\U0001f600",
]

NON_NULLABLE_COLUMNS = {
    *(
        "target",
        "row_id",
        "sk_id_prev",
        "sk_id_bureau",
        "file_id",
        "line_no",
        "raw_line",
    ),
    *("search_id", "stage", "trial_id", "boost_round", "fold", "epoch", "run_id"),
    *("c_custkey", "o_orderkey"),
}
TABLES_ALLOWING_DUPLICATES = {
    "installments_payments",
    "bureau",
    "bureau_balance",
    "cv_log",
    "epoch_log",
}


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    """Copy every table to ``output_dir`` with edge cases injected, and return that path."""
    tables = {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in SCHEMAS}
    hot_key = tables["application_train"]["sk_id_curr"][1].as_py()
    for name, table in tables.items():
        rows = [_perturb_row(row, name, hot_key) for row in table.to_pylist()]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rows[::7]
        if name == "application_test":
            rows[0]["sk_id_curr"] = hot_key
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _perturb_row(row: dict, table_name: str, hot_key: int) -> dict:
    """Perturb a row in place, seeding the RNG from its content so duplicates stay identical."""
    rng = random.Random(repr(row))
    is_application = table_name.startswith("application_")
    for column, value in row.items():
        if column in NON_NULLABLE_COLUMNS or (
            is_application and column == "sk_id_curr"
        ):
            continue
        if column == "sk_id_curr" and rng.random() < 1 / 3:
            row[column] = hot_key
        elif rng.random() < 0.01:
            row[column] = rng.choice([None, _pick_edge_case_value(value, rng)])
    return row


def _pick_edge_case_value(value, rng: random.Random):
    if isinstance(value, str):
        return rng.choice(EDGE_CASE_STRINGS)
    return float("nan") if isinstance(value, float) else None
