"""Brute-force reference implementations of the corpus operators, in plain Python."""

import re
from fractions import Fraction
from itertools import combinations


def alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_true_spans(mask) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]


def remove_repeated_passages(
    texts: dict, window_size: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        removed_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + window_size] = b"\x01" * window_size
        seen.update(windows)
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = find_true_spans(removed_mask), remaining
    return results


def shingle_sets(texts: dict, size: int) -> dict[int, set]:
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    return {
        doc_id: {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for doc_id, words in words_by_doc.items()
    }


def find_jaccard_pairs(
    shingles: dict, threshold: float
) -> dict[tuple[int, int], float]:
    min_similarity = Fraction(str(threshold))
    pairs = {}
    for left_id, right_id in combinations(sorted(shingles), 2):
        intersection_size = len(shingles[left_id] & shingles[right_id])
        union_size = (
            len(shingles[left_id]) + len(shingles[right_id]) - intersection_size
        )
        if intersection_size and intersection_size >= min_similarity * union_size:
            pairs[left_id, right_id] = intersection_size / union_size
    return pairs


def components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def measure_contamination(text, items, window=10, size=1, containment=1.0) -> tuple:
    """Return a document's word count, matched word count, matched spans and matched item ids."""
    words = alphanumeric_words(text)
    match_mask = bytearray(len(words))
    matched_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        window_size = min(window, len(item_words))
        ngram_size = min(size, window_size)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            for start in range(len(words) - window_size + 1):
                ngram_matches = [
                    words[start + i : start + i + ngram_size]
                    == item_words[item_start + i : item_start + i + ngram_size]
                    for i in range(window_size - ngram_size + 1)
                ]
                if sum(ngram_matches) >= Fraction(str(containment)) * len(
                    ngram_matches
                ):
                    match_mask[start : start + window_size] = b"\x01" * window_size
                    matched_ids.add(str(item_id))
    return len(words), sum(match_mask), find_true_spans(match_mask), sorted(matched_ids)


def top_k_inner_products(
    vectors: dict, queries: dict, k: int, skip_own_id: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors.items()
            if not (skip_own_id and vec_id == query_id)
        )
        for rank, (negated_score, vec_id) in enumerate(scores[:k], 1):
            results.append((query_id, rank, vec_id, -negated_score))
    return results
