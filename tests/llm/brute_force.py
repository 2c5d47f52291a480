"""Brute-force Python reference implementations of the operators."""

import re
from fractions import Fraction
from itertools import combinations, groupby


def remove_duplicate_spans(texts, window_size):
    """Map each ``doc_id`` to the spans covered by previously seen windows and the bytes left after removing them."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return result


def get_shingles(text, length=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(1, len(words) - length + 1))
        if words
    }


def find_similar_pairs(sets, threshold=Fraction(4, 5)):
    def are_similar(left, right):
        overlap = len(left & right)
        return overlap and overlap >= threshold * (len(left) + len(right) - overlap)

    return {
        (id_a, id_b)
        for id_a, id_b in combinations(sorted(sets), 2)
        if are_similar(sets[id_a], sets[id_b])
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def group_rows(rows, group_key, sort_key):
    sorted_rows = sorted(rows, key=lambda row: (row[group_key], row[sort_key]))
    return {
        value: list(group)
        for value, group in groupby(sorted_rows, lambda row: row[group_key])
    }
