"""Detect license notices using a positional index of rare words.

One pass over the texts indexes the positions of words from the license templates, and each word
gets an IDF from its document frequency. Each template's rarest mandatory word is its anchor. Only
anchors are looked up, and each hit gives a candidate start position for the template. The
template's postings are then intersected with the document's by relative position, and its key
phrases verified. There are no false negatives, since every match must contain its anchor.

Only built-in DataFrame operations are used. The texts are never shuffled, and broadcast or
collected data is bounded by the size of the templates.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.corpus import prepare_texts
from creditloom.llm.license_templates import TEMPLATES, LicenseTemplate
from creditloom.llm.words import ALPHANUMERIC
from creditloom.operators.small import create_local_table
from creditloom.sources.scratch import materialize, store_result

_ANCHORS_SCHEMA = (
    "word string, template int, anchor_place int, "
    "postings array<struct<place: int, word: string, is_mandatory: boolean, share: double>>"
)
_REQUIREMENTS_SCHEMA = (
    "template int, label string, is_base boolean, n_mandatory int, n_needed double"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan documents for license notices and return one summary row per document.

    The output columns are doc_id, n_words, n_base, first_word, last_word, base_labels, labels and
    score.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A template
    matches where all its key phrases and at least ``min_coverage`` of its words appear at their
    expected offsets. ``n_base`` counts base template matches; ``first_word`` and ``last_word`` are
    their minimum and maximum zero-based start positions. Both label columns are sorted arrays.
    ``score`` is the IDF-weighted fraction of words found in the best match, or 0 with no match.

    A null text has no words. Rows with a null id are dropped, and the rest are deduplicated by id.
    """

    def build_report() -> DataFrame:
        vocabulary = {word for template in templates for word, _ in template.words()}
        index = _build_positional_index(
            prepare_texts(docs, id_column, text_column), sorted(vocabulary)
        )
        matches = _match_templates(index, templates, min_coverage)
        base_start = F.when(F.col("is_base"), F.col("start").cast("long"))
        doc_summaries = matches.groupBy("doc_id").agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            F.collect_set(F.when(F.col("is_base"), F.col("label"))).alias(
                "base_labels"
            ),
            F.collect_set("label").alias("labels"),
            F.round(F.max("score"), 9).alias("score"),
        )
        report = index.select("doc_id", "n_words").join(doc_summaries, "doc_id", "left")
        label_columns = {
            name: _sorted_or_empty(name) for name in ("base_labels", "labels")
        }
        return report.withColumns(label_columns).fillna(0, ["n_base", "score"])

    return store_result(docs.sparkSession, "licenses", build_report)


def _sorted_or_empty(name: str) -> Column:
    return F.sort_array(F.coalesce(name, F.array()))


def _build_positional_index(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Materialize each document's word count and the positions of its vocabulary words."""
    text = F.col("text").cast("string")
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(f"{ALPHANUMERIC}+"), 0)
    terms = F.transform(
        "words",
        lambda word, position: F.when(
            word.isin(vocabulary),
            F.struct(position.alias("position"), word.alias("word")),
        ),
    )
    indexed = texts.select("doc_id", words.alias("words")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.array_compact(terms).alias("terms"),
    )
    return materialize(indexed, "licence-words")


def _select_anchors(
    index: DataFrame, templates: Sequence[LicenseTemplate]
) -> list[tuple]:
    """Return each template's anchor (highest-IDF mandatory word), id, anchor offset and postings."""
    doc_terms = index.select(F.explode(F.array_distinct("terms.word")).alias("word"))
    doc_freq = dict(doc_terms.groupBy("word").count().collect())
    n_documents = index.count()
    anchors = []
    for template_id, template in enumerate(templates):
        words = template.words()
        idf = [
            1 + math.log((1 + n_documents) / (1 + doc_freq.get(word, 0)))
            for word, _ in words
        ]
        postings = [
            (offset, *word, idf[offset] / sum(idf)) for offset, word in enumerate(words)
        ]
        anchor_offset = max(
            range(len(words)), key=lambda offset: (words[offset][1], idf[offset])
        )
        anchors.append((words[anchor_offset][0], template_id, anchor_offset, postings))
    return anchors


def _match_templates(
    index: DataFrame, templates: Sequence[LicenseTemplate], min_coverage: float
) -> DataFrame:
    spark = index.sparkSession
    anchors = _select_anchors(index, templates)
    anchor_words = sorted({word for word, *_ in anchors})
    candidate_docs = index.filter(
        F.exists("terms", lambda term: term["word"].isin(anchor_words))
    )
    doc_postings = candidate_docs.select("doc_id", F.inline("terms"))
    expected_postings = (
        doc_postings.join(
            F.broadcast(create_local_table(spark, anchors, _ANCHORS_SCHEMA)), "word"
        )
        .selectExpr(
            "doc_id", "template", "position - anchor_place AS start", "inline(postings)"
        )
        .withColumn("position", F.expr("start + place"))
    )
    alignments = (
        expected_postings.join(doc_postings, ["doc_id", "position", "word"])
        .groupBy("doc_id", "template", "start")
        .agg(
            F.count("*").alias("n_found"),
            F.count_if("is_mandatory").alias("n_mandatory_found"),
            F.sum("share").alias("score"),
        )
    )
    requirements = [
        (
            template_id,
            template.label,
            template.is_base,
            sum(flags),
            min_coverage * len(flags),
        )
        for template_id, template in enumerate(templates)
        for flags in [[is_mandatory for _, is_mandatory in template.words()]]
    ]
    candidate_matches = alignments.join(
        F.broadcast(create_local_table(spark, requirements, _REQUIREMENTS_SCHEMA)),
        "template",
    )
    return candidate_matches.filter(
        "n_mandatory_found = n_mandatory AND n_found >= n_needed"
    )
