"""Queries that run the corpus operators with production settings on a data directory.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as ``NAME.parquet``. Where an
operator returns texts or token ids, its query returns their checksums so runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.decontamination import OverlapConfig, find_contamination
from creditloom.llm.licenses import scan_licenses
from creditloom.llm.near_duplicates import near_duplicate_groups
from creditloom.llm.packing import chunk_documents, pack_pieces
from creditloom.llm.quality import QualityModel, fit_quality_model, score_documents
from creditloom.llm.repeated_passages import PassageDedupConfig, find_repeated_passages
from creditloom.llm.sharding import assign_shards
from creditloom.llm.shingle_prefixes import SimilarityConfig
from creditloom.llm.token_counts import count_tokens, load_piece_scores
from creditloom.llm.token_store import read_token_store, write_token_store
from creditloom.llm.tokenizing import resolve_tokenizer_path
from creditloom.llm.vector_search import VectorIndex, quantize
from creditloom.sources.scratch import resolve_output_dir
from creditloom.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    scores = load_piece_scores(resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))
    return count_tokens(read_corpus_table(spark, data_dir), scores)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir)
    scored = score_documents(docs, quality_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels table, holding out 25% for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_holdout()))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license notices and return the labels as comma-separated strings."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    label_columns = {
        name: F.array_join(name, ",") for name in ("base_labels", "labels")
    }
    return scanned.withColumns(label_columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = find_contamination(
        read_corpus_table(spark, data_dir), benchmark, OverlapConfig(10)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on 4-word shingles."""
    similarity = SimilarityConfig(shingle_words=4, threshold=0.85)
    return near_duplicate_groups(read_corpus_table(spark, data_dir), similarity)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing 50-byte substrings seen in earlier documents."""
    deduplicated = find_repeated_passages(
        read_corpus_table(spark, data_dir), PassageDedupConfig(window=50)
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards by language, source and length.

    Shards are balanced by bytes, so there is no guaranteed assignment if a shard is added.
    """
    docs = read_corpus_table(spark, data_dir)
    return assign_shards(docs, ["lang", "source", "n_chars"], n_shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every twentieth embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", scale=64).alias("vector")
    )
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read them back and checksum their token ids."""
    path = resolve_output_dir(spark, output_dir)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_store(read_corpus_table(spark, data_dir), path, tokenizer_path)
    return _with_checksum(read_token_store(spark, path))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = chunk_documents(
        read_corpus_table(spark, data_dir), tokenizer_path, SEQUENCE_TOKENS
    )
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS)


def _with_checksum(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
