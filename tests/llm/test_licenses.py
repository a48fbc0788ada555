"""Compare the indexed license scan with brute-force template matching at every position."""

import pytest

from creditloom.llm.license_templates import TEMPLATES, LicenseTemplate
from creditloom.llm.licenses import scan_licenses
from tests.llm import brute_force, made_up


def reference_scan(text):
    words = dict(enumerate(brute_force.alphanumeric_words(text)))
    matches = []
    for template in TEMPLATES:
        pattern = template.words()
        for start in range(-len(pattern), len(words)):
            hits = [
                words.get(start + i) == word.encode()
                for i, (word, _) in enumerate(pattern)
            ]
            keys_match = all(
                hit for hit, (_, is_key) in zip(hits, pattern, strict=True) if is_key
            )
            if keys_match and 2 * sum(hits) >= len(hits):
                matches.append((template, start))
    starts = [start for template, start in matches if template.is_base]
    return (
        *(
            len(words),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        ),
        sorted({template.label for template, _ in matches if template.is_base}),
        sorted({template.label for template, _ in matches}),
    )


def test_scan_matches_brute_force_on_exact_and_edited_notices(spark, rng):
    def make_notice():
        words = [word for word, _ in rng.choice(TEMPLATES).words()]
        return (
            rng.choice(" -\n")
            .join(made_up.apply_random_edits(rng, words, rng.randint(0, 2)))
            .upper()
        )

    notices = [
        f"{make_notice()} {made_up.generate_text(rng, rng.randint(0, 4))}{make_notice()}"
        for _ in range(150)
    ]
    texts = made_up.assign_random_ids(
        rng, [*made_up.EDGE_CASE_TEXTS, "cc cc by by cc by", "écc by", *notices]
    )
    actual = made_up.collect_by_id(
        scan_licenses(made_up.make_dirty_documents(spark, texts))
    )
    assert {n: row[1:-1] for n, row in actual.items()} == {
        n: reference_scan(texts[n]) for n in texts
    }
    assert all(
        (0 < row.score <= 1) if row.labels else row.score == 0
        for row in actual.values()
    )


def test_key_phrases_are_required_and_other_words_increase_score(spark, rng):
    texts = {
        1: made_up.generate_text(rng, 100_000) + "Released under the MIT License.",
        2: "Offered under the MIT license",
        3: "Released under the MIT flag, without a license",
    }
    exact, partial, unmatched = sorted(
        scan_licenses(made_up.make_documents(spark, texts)).collect()
    )
    assert (exact.n_words, exact.labels, exact.score) == (100_005, ["mit"], 1)
    assert partial.labels == ["mit"] and 0.5 < partial.score < 0.8
    assert unmatched.labels == []


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licenses(made_up.make_documents(spark, {})).collect() == []
    with pytest.raises(ValueError, match="no key phrase"):
        LicenseTemplate("vague", "some words")
