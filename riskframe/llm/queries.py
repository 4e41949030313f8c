"""Corpus operators exposed as full-table queries, ``(spark, data_dir) -> DataFrame``.

The queries use fixed production parameters and return digests instead of large outputs so that
runs are cheap to compare. Tokenizer files are read from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat_ws, crc32, expr, sha2, transform
from tokenizers import Tokenizer

from riskframe.llm import bpe, packing, token_counts, top_k, url_filter, warc
from riskframe.llm.bottom_k import SimilarityConfig, near_duplicates
from riskframe.llm.embedding_dedup import find_near_duplicate_vectors
from riskframe.llm.pii import PiiDetector
from riskframe.llm.pii_candidates import KINDS
from riskframe.llm.toxicity import ToxicityModel
from riskframe.llm.vocabulary import Vocabulary, read_tokenizer_file
from riskframe.llm.word_tokenizer import ID_BYTES
from riskframe.sources import files
from riskframe.sources.scratch import create_scratch_folder
from riskframe.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
TOKEN_LIMIT = 512
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"
URL_LIST = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th vector by fixed-point inner product."""
    vectors = top_k.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), scale=1024
    )
    return top_k.top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    vocabulary = Vocabulary.load(spark, _tokenizer_path(tokenizer_dir, BYTE_TOKENIZER))
    return bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        f"length(tokens) DIV {ID_BYTES} AS n_tokens",
        "sha2(tokens, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scored = fit_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "predicted",
        "size(passages) AS n_passages",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read the records back."""
    warc_dir = output_dir or create_scratch_folder(spark, "warc")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    return warc.read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: base span counts by kind and digest, and all spans serialized."""

    def serialize_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    detections = PiiDetector.from_formats(spark).find(
        read_corpus_table(spark, data_dir, "documents")
    )
    count_exprs = (
        f"bigint(size(filter(base_spans, s -> s.kind = '{k}'))) AS n_{k}" for k in KINDS
    )
    return detections.select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(serialize_spans("base_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    chunks = build_document_chunks(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("tokens")).drop("tokens"))


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at a cosine threshold of 0.95."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes, its tokens, and the characters that fit the token limit."""
    vocabulary = Vocabulary.load(spark, _tokenizer_path(tokenizer_dir, BYTE_TOKENIZER))
    docs = read_corpus_table(spark, data_dir, "documents")
    return token_counts.with_prefix_counts(docs, vocabulary).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        token_counts.total_tokens().cast("bigint").alias("n_tokens"),
        (token_counts.total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        token_counts.max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a similarity threshold of 85%."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_LIST``, falling back to rules mined from its matches."""
    return url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_LIST
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model on the labelled documents in ``data_dir``, holding out 20% of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {HOLDOUT_PREDICATE}"
    )
    return ToxicityModel.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def build_document_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks that fit one training sequence, using the word tokenizer."""
    path = _tokenizer_path(tokenizer_dir, WORD_TOKENIZER)
    tokenizer = Tokenizer.from_str(read_tokenizer_file(docs.sparkSession, path))
    return packing.chunk_documents(docs, tokenizer, END_OF_DOCUMENT)


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder of {filename}"
        )
    return files.join_path(folder, filename)


NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id % 100 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""
