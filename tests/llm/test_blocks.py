"""Test that global key counts are the same with direct and relayed exchange between blocks."""

from collections import Counter

import pyarrow as pa
import pytest

from creditloom.llm import blocks
from creditloom.llm.blocks import DocumentBlocks, get_global_key_counts
from creditloom.llm.corpus import prepare_texts
from creditloom.llm.words import NON_BLANK, build_byte_class_table, split_words
from tests.llm import made_up


@pytest.mark.parametrize("max_direct_blocks", [1000, 4])
def test_each_block_receives_global_word_counts(
    spark, rng, monkeypatch, max_direct_blocks
):
    monkeypatch.setattr(blocks, "_MAX_DIRECT_BLOCKS", max_direct_blocks)
    monkeypatch.setattr(blocks, "_MAX_TASKS", 1)
    texts = {n: " ".join(["hot", *made_up.words(rng, 20)]) for n in range(300)}
    doc_blocks = DocumentBlocks.deal(
        prepare_texts(made_up.make_documents(spark, texts)), block_bytes=3000
    )
    n_blocks = doc_blocks.count

    def extract_words(docs):
        return split_words(docs["text"], build_byte_class_table(NON_BLANK))

    def get_word_counts(docs, responses):
        words = extract_words(docs)
        counts = get_global_key_counts(words.hashes(), responses, n_blocks)
        return pa.table({"word": words.spell(slice(None)), "n": counts})

    responses = doc_blocks.count_keys(lambda docs: extract_words(docs).hashes())
    actual = doc_blocks.receive(
        responses, get_word_counts, "word binary, n long"
    ).collect()
    assert n_blocks > 16
    assert set(actual) == set(
        Counter(" ".join(texts.values()).encode().lower().split()).items()
    )
