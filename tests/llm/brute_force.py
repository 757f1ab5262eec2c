"""Brute-force reference implementations of the operators, for (doc_id, text) rows with unique ids."""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    groups = {node: {node} for node in ids}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_LOWER))
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def near_duplicates(rows: Sequence[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    roots = components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def near_vectors(rows: Sequence[tuple], min_cosine: float) -> list[tuple]:
    """Cluster (vec_id, embedding, label) rows by pairwise cosine similarity within each label."""
    valid_rows = [
        (vec_id, vector, label, math.sumprod(vector, vector))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    ]
    edges = [
        (a, b)
        for (a, u, u_label, u_norm_sq), (b, v, v_label, v_norm_sq) in combinations(
            valid_rows, 2
        )
        if u_label == v_label
        and len(u) == len(v)
        and math.sumprod(u, v) / math.sqrt(u_norm_sq * v_norm_sq) >= min_cosine
    ]
    degrees = defaultdict(int)
    for node in (node for edge in edges for node in edge):
        degrees[node] += 1
    roots = components([row[0] for row in rows], edges)
    return [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def remove_repeated_spans(
    sequences: Mapping[int, Sequence], width: int
) -> dict[int, tuple[list[tuple[int, int]], list]]:
    """Remove n-grams seen under a smaller id, returning the maximal removed spans and remaining tokens per id."""
    seen, result = set(), {}
    for doc_id, tokens in sorted(sequences.items()):
        ngrams = [
            tokens[start : start + width] for start in range(len(tokens) - width + 1)
        ]
        removed = [False] * len(tokens)
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                removed[start : start + width] = [True] * width
        seen.update(ngrams)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        result[doc_id] = [(run[0], run[-1] + 1) for run in runs], [
            t for t, is_removed in zip(tokens, removed) if not is_removed
        ]
    return result


def repeated_words(rows: Sequence[tuple], width: int = 13) -> list[tuple]:
    sequences = {doc_id: tuple(words(text)) for doc_id, text in rows}
    return [
        (
            doc_id,
            len(sequences[doc_id]),
            len(sequences[doc_id]) - len(remaining),
            spans,
            " ".join(remaining),
        )
        for doc_id, (spans, remaining) in remove_repeated_spans(
            sequences, width
        ).items()
    ]


def repeated_bytes(rows: Sequence[tuple], width: int = 50) -> list[tuple]:
    sequences = {doc_id: (text or "").encode() for doc_id, text in rows}
    return [
        (
            doc_id,
            len(sequences[doc_id]),
            len(sequences[doc_id]) - len(remaining),
            spans,
            bytes(remaining),
        )
        for doc_id, (spans, remaining) in remove_repeated_spans(
            sequences, width
        ).items()
    ]


def find_base_phrases(rows: Sequence[tuple]) -> list[tuple]:
    """Return each row's id, word count, match count, first and last match offsets, and labels."""
    result = []
    for doc_id, text in rows:
        tokens = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )
        matches = [
            (start, label)
            for phrase, label in _PHRASES.items()
            for phrase_tokens in [phrase.split()]
            for start in range(len(tokens))
            if tokens[start : start + len(phrase_tokens)] == phrase_tokens
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        result.append(
            (
                doc_id,
                len(tokens),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    return result


def compute_mix_targets(
    sizes: Mapping, weights: Mapping, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its epoch cap."""
    targets = {}
    while pending := [
        source for source in sizes if source not in targets and weights[source] > 0
    ]:
        remaining = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in pending)
            for source in pending
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in pending
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
    return {source: targets.get(source, 0) for source in sizes}
