"""Compare token counts with the unigram tokenizer from the ``tokenizers`` library."""

import math

import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from creditloom.llm.queries import PIECE_VOCABULARY
from creditloom.llm.token_counts import (
    ScoreTrie,
    count_tokens,
    load_piece_scores,
    aggregate_token_counts,
)
from creditloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm import made_up

TOY_SCORES = {
    " ": -2.0,
    "a": -2.0,
    "b": -2.0,
    "c": -2.0,
    " a": -3.0,
    "ab": -1.0,
    "bc": -1.0,
}


def test_counts_match_reference_unigram_tokenizer(spark, rng):
    scores = load_piece_scores(resolve_tokenizer_path(PIECE_VOCABULARY))
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    byte_pieces = [(f"<0x{byte:02X}>", min(scores.values())) for byte in range(256)]
    tokenizer = Tokenizer(
        models.Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, True)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"\n| [^ \n]*"), "isolated")

    edge_cases = [
        "  two  spaces \n\n",
        "𒀀𒀁 unknown",
        "x" * 30_000,
        made_up.generate_text(rng, 60_000),
    ]
    texts = made_up.assign_random_ids(
        rng, [*made_up.EDGE_CASE_TEXTS, *edge_cases, made_up.generate_text(rng, 50)]
    )
    actual = made_up.collect_by_id(
        count_tokens(made_up.make_dirty_documents(spark, texts), scores)
    )
    assert {doc_id: (row.n_bytes, row.n_tokens) for doc_id, row in actual.items()} == {
        doc_id: (
            (len(text.encode()), len(tokenizer.encode(" " + text))) if text else (0, 0)
        )
        for doc_id, text in texts.items()
    }


def test_shared_prefix_is_scored_once():
    trie = ScoreTrie(TOY_SCORES)
    end_nodes = [
        trie.insert(pre_token) for pre_token in (" abc", " ab", " abc", " abé")
    ]
    assert len(trie.scores) == 1 + len(" abc") + len("é")
    assert [(trie.scores[node], trie.counts[node]) for node in end_nodes] == [
        (-4, 2),
        (-3, 2),
        (-4, 2),
        (-16, 4),
    ]


def test_totals_by_source_include_null_source(spark):
    docs = made_up.make_documents(spark, {1: "abc", 2: "abc ab", 3: "c", 4: None})
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 3, "web"))
    totals = aggregate_token_counts(docs, count_tokens(docs, TOY_SCORES), ["source"])
    assert set(totals.collect()) == {("web", 2, 9, 6), (None, 2, 1, 2)}


def test_empty_input_produces_no_counts(spark):
    assert count_tokens(made_up.make_documents(spark, {}), TOY_SCORES).collect() == []
