"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near-duplicates, redact PII and pack the remaining text
into sequences of 2,048 tokens. Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is
the data directory, and all but the last preserve the columns of ``docs``. Null texts, empty texts
and empty DataFrames pass through every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskframe.llm.bottom_k import drop_near_duplicates
from riskframe.llm.packing import assemble_sequences, pack
from riskframe.llm.pii import PiiDetector
from riskframe.llm.queries import (
    read_corpus_table,
    build_document_chunks,
    fit_toxicity_model,
)
from riskframe.session import get_session
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model fitted on the labelled documents. Does not deduplicate."""
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity, keeping the smallest id per group and dropping null ids."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. Keeps all rows."""
    redacted = PiiDetector.from_formats(spark).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every document into chunks and pack the chunks into sequences.

    Returns ``(doc_id, piece, start, length, tokens, sequence_id, offset)`` rows.
    """
    return pack(build_document_chunks(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Write the table ``sequences``, one row per training sequence, from a data folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    packed = run(get_session("corpus pipeline"), args.data_dir)
    write_table(assemble_sequences(packed), args.output_dir, "sequences")


if __name__ == "__main__":
    main()
