"""Brute-force reference implementations that follow the operators' definitions directly."""

import math
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import xxhash

from riskloom.llm.ngram_trie import PROBABILITIES, quantize


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = lower_words(text)
    shingles = [
        " ".join(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(fingerprints: Sequence[tuple[int, int]], radius: int) -> dict[int, int]:
    """Map each ID to its connected component's minimum ID, linking fingerprints within Hamming distance ``radius``."""
    component_ids = {}
    for root, root_fingerprint in sorted(fingerprints):
        if root not in component_ids:
            component_ids[root], stack = root, [root_fingerprint]
            while stack:
                current = stack.pop()
                for doc_id, candidate in fingerprints:
                    if (
                        doc_id not in component_ids
                        and ((current ^ candidate) % 2**64).bit_count() <= radius
                    ):
                        component_ids[doc_id] = root
                        stack.append(candidate)
    return component_ids


def deduplicate_passages(docs: Sequence[tuple], window_size: int) -> list[list[str]]:
    """Return each document's words after removing windows that also occur in a document with a lower ID."""
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, words(text)) for doc_id, text in docs
    ]
    first_doc_ids = {}
    for doc_id, tokens in sorted(tokenized_docs):
        for i in range(len(tokens) - window_size + 1):
            first_doc_ids.setdefault(tuple(tokens[i : i + window_size]), doc_id)
    deduplicated = []
    for doc_id, tokens in tokenized_docs:
        starts = [
            i
            for i in range(len(tokens) - window_size + 1)
            if first_doc_ids[tuple(tokens[i : i + window_size])] < doc_id
        ]
        duplicate_positions = {
            i + offset for i in starts for offset in range(window_size)
        }
        deduplicated.append(
            [token for i, token in enumerate(tokens) if i not in duplicate_positions]
        )
    return deduplicated


def as_stored(probability: float) -> float:
    """Round-trip a probability through 8-bit quantization."""
    return PROBABILITIES[quantize(np.array(probability))]


class NgramModel:
    """Smoothed n-gram model built from raw counts. ``stored`` is applied to the values the trie would store."""

    def __init__(
        self, texts: Sequence[str | None], order: int, stored=as_stored
    ) -> None:
        self.order = order
        self.stored = stored
        self.counts = Counter()
        self.contexts = Counter()
        for text in texts:
            for context, token in self._steps(text):
                for start in range(len(context) + 1):
                    self.counts[*context[start:], token] += 1
                    self.contexts[context[start:]] += 1
        self.tokens = self.contexts[()]
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def base(self, token: str) -> float:
        return (self.counts[(token,)] + 0.1) / (
            self.tokens + 0.1 * (len(self.vocabulary) + 1)
        )

    def probability(self, context: tuple, token: str) -> float:
        prob = self.base(token)
        for length in range(1, len(context) + 1):
            if total := self.contexts[context[-length:]]:
                smoothing = 8 * total**0.75
                count = self.counts[*context[-length:], token]
                backoff = smoothing / (total + smoothing)
                mass = self.stored(count / (total + smoothing)) if count else 0
                prob = mass + (self.stored(backoff) if length > 1 else backoff) * prob
        return min(prob, 1)

    def scores(self, text: str | None) -> tuple[int, int, int, float, float]:
        """Return ``(n_tokens, n_known, train_tokens, base_score, score)`` for a text."""
        ngrams = self._steps(text)
        return (
            len(ngrams),
            sum(self.counts[(token,)] > 0 for _, token in ngrams),
            self.tokens,
            sum(math.log10(self.base(token)) for _, token in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )

    def _steps(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = ("the beginning", *lower_words(text), "the end")
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]


def exact_top_k(
    queries: dict[int, list[int]], vectors: dict[int, list[int]], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        candidates = {
            vec_id: vector for vec_id, vector in vectors.items() if vec_id != query_id
        }
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), candidate_id)
            for candidate_id, vector in candidates.items()
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)
