import pandas as pd
import pytest

from riskframe.plans.inferred_job import run_inferred_job
from tests.support import assert_rows

SNAPSHOT_HEADER = "ROW_ID,SK_ID_CURR,MONTHS_BALANCE"
DELIVERY = {
    "application_train": "SK_ID_CURR,TARGET,BRANCH\n1,1,north\n",
    "application_test": "BRANCH,SK_ID_CURR\n7,2\n",
    "previous_application": "SK_ID_CURR,AMT_CREDIT,SHOP\n1,10,b\n1,NA,b\n,5,a\n",
    "credit_card_balance": f"{SNAPSHOT_HEADER},NOTE,FEE\n1,1,-2,7,30\n2,1,-1,severe,0\n3,2,,1,1\n",
    "bureau": "SK_ID_CURR,FEE,REMARK\n2,4,ignored\n",
    "pos_cash_balance": f"{SNAPSHOT_HEADER},CNT_INSTALMENT,CNT_INSTALMENT_FUTURE,SK_DPD,SK_DPD_DEF\n",
    "installments_payments": "SK_ID_CURR,DAYS_LATE\n1,1\n1,2\n",
    "bureau_balance": "SK_ID_BUREAU\n1\n",
}


def run(spark, tmp_path, csv_by_table):
    for name, content in csv_by_table.items():
        (tmp_path / "csv" / name).mkdir(parents=True)
        (tmp_path / "csv" / name / "rows.csv").write_text(content)
    return run_inferred_job(spark, str(tmp_path / "csv"), str(tmp_path / "out"))


def test_job_aggregates_columns_from_inferred_schema(spark, tmp_path):
    features = run(spark, tmp_path, DELIVERY).select(
        *("sk_id_curr", "target", "branch", "total_prev_loan_amt", "shop"),
        *("fee", "note", "fee_bavg", "days_late"),
    )
    expected = [
        (1, 1, "north", 10, "1", 10, "severe", None, 1.5),
        (2, None, "7", None, None, None, None, 4, None),
    ]
    assert_rows(features, expected)
    report = pd.read_parquet(tmp_path / "out" / "source_columns.parquet")
    prev_app_report = report[report.table_name == "previous_application"].set_index(
        "column_name"
    )
    expected_types = {"sk_id_curr": "double", "amt_credit": "double", "shop": "string"}
    assert dict(prev_app_report.data_type) == expected_types
    assert set(prev_app_report.n_rows) == {3}


def test_missing_required_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="previous_application.*amt_credit"):
        run(spark, tmp_path, DELIVERY | {"previous_application": "SK_ID_CURR\n1\n"})
    assert not (tmp_path / "out").exists()
