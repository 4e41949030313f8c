import re

import pandas as pd

import corpus_pipeline
from tests.llm.support import documents
from tests.llm.test_bottom_k import brute_force_dedup
from tests.llm.test_packing import count_gapless_sequences, expected_pieces
from tests.llm.test_pii import find_reference_spans
from tests.support import assert_rows


def test_each_stage_processes_full_output_of_previous_stage(
    spark, data_dir, tmp_path, monkeypatch, word_tokenizer
):
    source = pd.read_parquet(f"{data_dir}/documents.parquet").assign(
        score="mine", spans="mine"
    )
    edge_cases = pd.DataFrame(
        {"doc_id": [-1, -2, -3, -3], "text": [None, "", "twice", "twice"]}
    )
    source = pd.concat(
        [source.convert_dtypes(convert_string=False), edge_cases], ignore_index=True
    )
    source.to_parquet(tmp_path / "documents.parquet")
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    stage_inputs = []

    def capture_input(stage):
        def run_stage(spark, docs, sf_dir):
            stage_inputs.append(
                docs.toPandas().sort_values("doc_id", ignore_index=True)
            )
            return stage(spark, docs, sf_dir)

        return run_stage

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    _, non_toxic, deduped, redacted = stage_inputs
    assert all(list(docs.columns) == list(source.columns) for docs in stage_inputs)

    retention_rates = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.45
    clusters = brute_force_dedup(zip(non_toxic.doc_id, non_toxic.text), 80)
    assert list(deduped.doc_id) == [
        doc_id for doc_id, *_, is_first in clusters if is_first
    ]
    assert list(deduped.doc_id[:3]) == [-3, -2, -1] and redacted.doc_id.equals(
        deduped.doc_id
    )
    for before, after, n_chars in zip(deduped.text, redacted.text, redacted.n_chars):
        assert not find_reference_spans(after) and (
            after is None or len(after) == n_chars
        )
        assert after == before or re.search("[0-9@]", before)
    expected = expected_pieces(
        word_tokenizer, zip(redacted.doc_id, redacted.text), 2048
    )
    assert_rows(packed.drop("sequence_id", "offset"), expected)
    assert count_gapless_sequences(packed.toPandas(), 2048) < len(redacted)


def test_all_stages_handle_empty_input(spark, small_dir):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert_rows(docs, [])
