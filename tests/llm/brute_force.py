"""Brute-force reference implementations of the exact operators."""

import re
from collections import defaultdict
from itertools import combinations, groupby


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        if words
        else set()
    )


def near_duplicate_components(
    texts: dict[int, str | None], width: int = 5, min_jaccard_pct: int = 75
) -> dict[int, tuple]:
    """Return each document's shingle count and the smallest document ID in its connected component."""
    shingles_by_doc = {
        doc_id: shingle_set(text, width) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        overlap = len(shingles_by_doc[left] & shingles_by_doc[right])
        if 100 * overlap >= min_jaccard_pct * (
            len(shingles_by_doc[left]) + len(shingles_by_doc[right]) - overlap
        ):
            low, high = sorted([find_root(left), find_root(right)])
            parent[high] = low
    return {
        doc_id: (len(shingles_by_doc[doc_id]), find_root(doc_id)) for doc_id in texts
    }


def remove_repeated_spans(
    texts: dict[int, str | None], length: int = 50
) -> dict[int, tuple[list, bytes]]:
    """Return each document's removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = [False] * len(data)
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = [True] * length
        seen.update(windows)
        spans = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = [
            (offsets[0], offsets[-1] + 1) for offsets in spans
        ], remaining_bytes
    return results
