"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. Rows with a null doc_id are
dropped, rows sharing a doc_id are treated as one document, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.corpus import materialize_step
from creditloom.llm.decontamination import drop_contaminated
from creditloom.llm.near_duplicates import drop_near_duplicates
from creditloom.llm.packing import chunk_documents, pack_pieces
from creditloom.llm.quality import drop_low_quality
from creditloom.llm.queries import (
    BYTE_TOKENIZER,
    SEQUENCE_TOKENS,
    quality_model,
    read_corpus_table,
)
from creditloom.llm.repeated_passages import strip_repeated_passages
from creditloom.llm.shingle_prefixes import SimilarityConfig
from creditloom.llm.tokenizing import resolve_tokenizer_path
from creditloom.sources.scratch import store_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop low-quality documents.

    Null and empty texts are scored normally. If no document is labelled, all documents are kept.
    """
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest doc_id in each cluster.

    Uses a similarity threshold of 0.8 on 5-word shingles. Texts without words never match and
    are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more found in an earlier document and update ``n_chars``.

    Documents that become empty are dropped. Texts that were already null or empty are unchanged.
    """
    stripped_df = strip_repeated_passages(docs, window=50)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, their checksum and its sequence position.

    A null or empty text yields one chunk containing only the end-of-document token.
    """
    chunks_df = chunk_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""

    def build_sequences() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir)
        *filter_stages, (_, last_stage) = STAGES
        for name, stage in filter_stages:
            docs = materialize_step(stage(spark, docs, sf_dir), name)
        return last_stage(spark, docs, sf_dir)

    return store_result(spark, "training-sequences", build_sequences)
