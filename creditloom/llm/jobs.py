"""Batch jobs that run the corpus operators on Parquet input. No job overwrites existing output.

Documents have ``doc_id`` and ``text`` columns. Filter jobs preserve all other columns, so they can
be chained, and return document and byte counts for their input and output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import quality
from creditloom.llm.corpus import to_utf8_bytes
from creditloom.llm.decontamination import OverlapConfig, drop_contaminated
from creditloom.llm.licenses import scan_licenses
from creditloom.llm.near_duplicates import drop_near_duplicates
from creditloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from creditloom.llm.repeated_passages import PassageDedupConfig, strip_repeated_passages
from creditloom.llm.sharding import assign_shards, write_shards
from creditloom.llm.shingle_prefixes import SimilarityConfig
from creditloom.llm.token_counts import count_tokens, load_piece_scores
from creditloom.llm.token_store import write_token_store
from creditloom.llm.vector_search import VectorIndex, quantize
from creditloom.sources.scratch import scratch_scope
from creditloom.sources.storage import exists


def run_token_counts(
    spark: SparkSession, input_path: str, vocabulary_path: str, output_dir: str
) -> DataFrame:
    """Count the tokens in each document using a SentencePiece unigram vocabulary."""
    docs = spark.read.parquet(input_path)
    scores = load_piece_scores(vocabulary_path)
    return _compute_and_write(spark, output_dir, lambda: count_tokens(docs, scores))


def run_license_scan(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Detect the license notices in each document."""
    return _compute_and_write(
        spark, output_dir, lambda: scan_licenses(spark.read.parquet(input_path))
    )


def run_quality_training(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    output_dir: str,
    label_column: str = "quality",
    max_rows: int = quality.TrainingConfig.max_rows,
) -> None:
    """Train a quality classifier on binary (0/1) document labels and save it."""
    _require_new_path(spark, output_dir)
    docs = spark.read.parquet(input_path)
    labels = spark.read.parquet(labels_path)
    training_config = quality.TrainingConfig(max_rows)
    model = quality.fit_quality_model(
        docs, labels, training_config, label_column=label_column
    )
    model.save(spark, output_dir)


def run_quality_filter(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_dir: str,
    accepted_score: float = quality.ACCEPTANCE_THRESHOLD,
) -> DataFrame:
    """Filter out low-quality documents using a saved classifier."""
    model = quality.QualityModel.load(spark, model_path)
    return _run_filter_job(
        spark, input_path, output_dir, quality.drop_low_quality, model, accepted_score
    )


def run_near_duplicate_filter(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    shingle_words: int = SimilarityConfig.shingle_words,
    threshold: float = SimilarityConfig.threshold,
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    similarity_config = SimilarityConfig(shingle_words, threshold)
    return _run_filter_job(
        spark, input_path, output_dir, drop_near_duplicates, similarity_config
    )


def run_passage_filter(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    window: int = PassageDedupConfig.window,
) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return _run_filter_job(
        spark, input_path, output_dir, strip_repeated_passages, window
    )


def run_decontamination(
    spark: SparkSession,
    input_path: str,
    benchmark_path: str,
    output_dir: str,
    window_words: int = OverlapConfig.window_words,
    containment: float = OverlapConfig.containment,
) -> DataFrame:
    """Filter out documents that contain a benchmark passage."""
    benchmark = spark.read.parquet(benchmark_path)
    overlap_config = OverlapConfig(
        window_words, containment, min(window_words, OverlapConfig.shingle_words)
    )
    return _run_filter_job(
        spark, input_path, output_dir, drop_contaminated, benchmark, overlap_config
    )


def run_sharding(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Write the documents as evenly sized shards and return document and byte counts per shard."""
    _require_new_path(spark, output_dir)
    docs = spark.read.parquet(input_path)
    assignment = assign_shards(docs, dimensions, target_bytes=target_bytes)
    write_shards(docs, assignment, output_dir)
    size_aggs = F.count("*").alias("n_documents"), F.sum("size").alias("n_bytes")
    return assignment.groupBy("shard").agg(*size_aggs).orderBy("shard")


def run_packing(
    spark: SparkSession,
    input_path: str,
    tokenizer_path: str,
    output_dir: str,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize the documents and write them as packed training sequences."""

    def build_sequences() -> DataFrame:
        chunks = chunk_documents(
            spark.read.parquet(input_path), tokenizer_path, capacity, end_id
        )
        return assemble_sequences(pack_pieces(chunks, capacity))

    return _compute_and_write(spark, output_dir, build_sequences)


def run_token_export(
    spark: SparkSession,
    input_path: str,
    tokenizer_path: str,
    output_dir: str,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize the documents into binary shards, and return their manifest."""
    return write_token_store(
        spark.read.parquet(input_path), output_dir, tokenizer_path, end_id
    )


def run_vector_indexing(
    spark: SparkSession, input_path: str, output_dir: str, scale: int = 64
) -> None:
    """Quantize a table of vec_id and embedding, index it, and save the index."""
    _require_new_path(spark, output_dir)
    with scratch_scope(spark):
        VectorIndex.build(_read_vectors(spark, input_path, scale)).save(output_dir)


def run_vector_search(
    spark: SparkSession,
    queries_path: str,
    index_path: str,
    output_dir: str,
    k: int = 20,
    scale: int = 64,
    skip_own_id: bool = False,
) -> DataFrame:
    """Search a saved index for each query embedding's top ``k`` matches by inner product."""
    index = VectorIndex.load(spark, index_path)
    queries = _read_vectors(spark, queries_path, scale)
    return _compute_and_write(
        spark, output_dir, lambda: index.search(queries, k, skip_own_id=skip_own_id)
    )


def _read_vectors(spark: SparkSession, path: str, scale: int) -> DataFrame:
    return spark.read.parquet(path).select(
        "vec_id", quantize("embedding", scale).alias("vector")
    )


def _require_new_path(spark: SparkSession, path: str) -> None:
    """Fail fast if the path exists. Spark would also raise, but only after the work is done."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def _compute_and_write(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    _require_new_path(spark, path)
    with scratch_scope(spark):
        compute().write.parquet(path)
    return spark.read.parquet(path)


def _run_filter_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    filter_fn: Callable,
    *filter_args: object,
) -> DataFrame:
    docs = spark.read.parquet(input_path)
    filtered_docs = _compute_and_write(
        spark, output_dir, lambda: filter_fn(docs, *filter_args)
    )
    return _summarize_size(docs, "input").union(
        _summarize_size(filtered_docs, "output")
    )


def _summarize_size(docs: DataFrame, name: str) -> DataFrame:
    n_bytes = F.coalesce(F.sum(F.octet_length(to_utf8_bytes("text"))), F.lit(0)).alias(
        "n_bytes"
    )
    return docs.agg(
        F.lit(name).alias("table"), F.count("*").alias("n_documents"), n_bytes
    )
