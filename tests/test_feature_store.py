import shutil

import pandas as pd
import pytest

from riskframe.plans.feature_store import FeatureStore
from riskframe.plans.recipe import FEATURE_SOURCES
from riskframe.sources import files
from tests.support import assert_rows, collect_rows, make_source_df


def row(applicant_id, **values):
    return {"sk_id_curr": applicant_id, **values}


def card(row_id, applicant_id, month, balance, status):
    return row(
        applicant_id,
        row_id=row_id,
        months_balance=month,
        amt_balance=balance,
        name_contract_status=status,
    )


INITIAL_RECORDS = {
    "application_train": [
        row(1, target=1),
        row(2, target=0),
        row(3, target=0),
        row(5, target=0),
    ],
    "previous_application": [
        row(1, amt_credit=10.0, channel_type="y"),
        row(1, amt_credit=30.0, channel_type="x"),
        row(2),
        row(4, amt_credit=50.0, channel_type="y"),
        row(None, channel_type="w"),
    ],
    "credit_card_balance": [card(1, 1, -2, 400.0, "late"), card(2, 2, -1, None, None)],
    "bureau": [row(1, amt_annuity=1.0), row(1), row(9, amt_annuity=7.0)],
    "installments_payments": [row(3, amt_payment=5.0)],
}
FIRST_DELIVERY = {
    "application_test": [row(4), row(5)],
    "credit_card_balance": [
        card(3, 1, -1, 100.0, "open"),
        card(4, 2, -1, 50.0, "open"),
    ],
    "bureau": [row(1, amt_annuity=4.0), row(1, amt_annuity=4.0), row(None), row(8)],
}
SECOND_DELIVERY = {
    "application_train": [row(3, target=1, amt_credit=99.0), row(8, target=0)],
    "previous_application": [row(None, channel_type="A new first level")],
}


def make_source_tables(spark, *batches, names=None):
    return {
        name: make_source_df(
            spark, name, [r for batch in batches for r in batch.get(name, [])]
        )
        for name in names or batches[0]
    }


def build_store(spark, store_dir, *batches, refreshable=False):
    store = FeatureStore(spark, str(store_dir))
    store.build(make_source_tables(spark, *batches, names=FEATURE_SOURCES), refreshable)
    return store


def test_build_computes_expected_features(spark, tmp_path):
    features = build_store(spark, tmp_path, INITIAL_RECORDS, FIRST_DELIVERY).read()
    assert len(features.columns) == 102
    result = features.where("sk_id_curr < 5").select(
        *(
            "sk_id_curr",
            "prev_app_count",
            "total_prev_loan_amt",
            "amt_credit_pavg",
            "channel_type",
        ),
        *(
            "amt_balance",
            "name_contract_status_ccavg",
            "amt_annuity_bavg",
            "amt_payment",
        ),
    )
    expected = [
        (1, 2, 40, 20, "2", 200, "open", 3, None),
        (2, 1, 0, None, "0", None, None, None, None),
        (3, None, None, None, None, None, None, None, 5),
        (4, 1, 50, 50, "3", None, None, None, None),
    ]
    assert_rows(result, expected)


def test_merge_matches_full_rebuild_and_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch
):
    store = build_store(spark, tmp_path / "merged", INITIAL_RECORDS, refreshable=True)
    initial_rows = collect_rows(store.read())
    batch = make_source_tables(spark, FIRST_DELIVERY)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", raise_interrupted)
        store.merge(batch, "first")
    store = FeatureStore(spark, str(tmp_path / "merged"))
    assert_rows(store.read(), initial_rows)

    actions = [(1, "updated"), (2, "updated"), (3, "kept"), (5, "kept")]
    actions += [(4, "inserted"), (5, "inserted")]
    for _ in range(2):
        assert_rows(
            store.merge(batch, "first").select("sk_id_curr", "merge_action"), actions
        )
    assert len(store.table.commits()) == 2
    assert_rows(
        store.read(),
        collect_rows(
            build_store(spark, tmp_path / "one", INITIAL_RECORDS, FIRST_DELIVERY).read()
        ),
    )

    store.merge(make_source_tables(spark, SECOND_DELIVERY), "second")
    unchanged_rows = [
        r for r in INITIAL_RECORDS["application_train"] if r["sk_id_curr"] != 3
    ]
    batches = (
        INITIAL_RECORDS | {"application_train": unchanged_rows},
        FIRST_DELIVERY,
        SECOND_DELIVERY,
    )
    assert_rows(
        store.read(),
        collect_rows(build_store(spark, tmp_path / "two", *batches).read()),
    )


def test_new_level_recodes_only_rows_with_shifted_codes(spark, tmp_path):
    store = build_store(spark, tmp_path, INITIAL_RECORDS, refreshable=True)
    batch = make_source_tables(
        spark, {"previous_application": [row(3, channel_type="v")]}
    )
    merged = store.merge(batch, "new level").select(
        "sk_id_curr", "channel_type", "merge_action"
    )
    expected = [
        (1, "3", "recoded"),
        (2, "0", "kept"),
        (3, "1", "updated"),
        (5, None, "kept"),
    ]
    assert_rows(merged, expected)
    channels = store.dictionary("previous_application").where(
        "column_name = 'channel_type'"
    )
    assert_rows(channels.select("code", "category"), enumerate(["NULL", *"vwxy"]))


def test_rebuild_overwrites_table(spark, tmp_path):
    build_store(spark, tmp_path, INITIAL_RECORDS)
    store = build_store(spark, tmp_path, {"application_test": [row(7)]})
    assert_rows(store.read().select("sk_id_curr", "prev_app_count"), [(7, None)])
    with pytest.raises(ValueError, match="not built as refreshable"):
        store.merge(make_source_tables(spark, FIRST_DELIVERY), "first")
    with pytest.raises(ValueError, match="bureau_balance"):
        store.merge(
            {"bureau_balance": make_source_df(spark, "bureau_balance", [])}, "other"
        )


def test_merge_into_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        FeatureStore(spark, str(tmp_path)).merge({}, "first")
