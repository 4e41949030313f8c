import pandas as pd
import pytest

from riskframe.cli import main
from riskframe.queries import discover_queries
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import read_table, read_tables, write_table
from tests.support import assert_rows, make_source_df


def run(*args):
    main([str(arg) for arg in args])


def test_parse_loads_raw_files_and_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    # Synthetic test data; the last line is deliberately malformed.
    (tmp_path / "raw" / "monday.csv").write_text('TARGET,SK_ID_CURR\n1,7\n0,"8\n')
    run("parse", tmp_path / "raw", tmp_path)
    accepted = pd.read_parquet(
        tmp_path / "applications.parquet", columns=["sk_id_curr", "target"]
    )
    rejected = pd.read_parquet(tmp_path / "quarantine.parquet").drop(columns="file_id")
    assert accepted.to_numpy().tolist() == [[7, 1]]
    assert rejected.to_numpy().tolist() == [[3, "bad_quoting", '0,"8']]


def test_stream_processes_available_data_and_terminates(spark, tmp_path):
    payments = [{"sk_id_curr": 1, "amt_payment": amount} for amount in (1.0, 3.0, None)]
    make_source_df(spark, "installments_payments", payments).write.parquet(
        str(tmp_path / "inbox")
    )
    run("stream", "installment-means", tmp_path / "inbox", tmp_path / "job")
    result = KeyedTable(spark, str(tmp_path / "job" / "table"), ["sk_id_curr"]).read()
    assert_rows(result.select("sk_id_curr", "n_rows", "amt_payment"), [(1, 3, 2)])


def test_named_query_writes_result(spark, small_dir, tmp_path):
    run("query", "label_balance", small_dir, "--output-dir", tmp_path)
    assert pd.read_parquet(
        tmp_path / "label_balance.parquet"
    ).share.sum() == pytest.approx(1)


def test_every_named_query_has_docstring():
    assert all(query.__doc__ for query in discover_queries().values())


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", "anywhere")
    assert "invalid choice" in capsys.readouterr().err
