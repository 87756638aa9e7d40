"""Bottom-k sketches of word shingle sets, with approximate and exact Jaccard similarity tests."""

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from txnrisk.llm.linking import PairPredicate
from txnrisk.llm.text_blocks import GOLDEN_RATIO, TextBlock, hash_words, mix64

SKETCH_SCHEMA = "n_shingles long, digest binary, sketch array<long>, min_overlaps int"

# Hashes are 63-bit, so this sentinel sorts after all of them.
_MISSING_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Similarity:
    """Similarity criteria and sketch accuracy settings for near-duplicate detection.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. ``miss_chance`` bounds a sketch filter's false
    negative probability for a pair whose Jaccard similarity is exactly ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 96
    miss_chance: float = 1e-6

    def __post_init__(self):
        # Below 2/3, similar sets are not guaranteed to share a pair of adjacent hashes.
        if not 2 / 3 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 2/3 and at most 1: {self.threshold}"
            )

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes of each text in ascending order."""
        block = TextBlock.of(texts)
        words = block.words()
        word_hashes = hash_words(block.lower_case(), words)
        shingles = _hash_shingles(word_hashes, self.shingle_words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                yield _sorted_distinct(shingles[start : end - self.shingle_words + 1])
            else:
                yield _hash_shingles(word_hashes[start:end], max(end - start, 1))

    def sketch(self, texts: pa.Array) -> list[Sequence]:
        """Compute the ``SKETCH_SCHEMA`` columns. The digest covers a text's full shingle set."""
        rows = []
        for hashes in self.hashed_sets(texts):
            size = len(hashes)
            digest = xxhash.xxh3_128_digest(hashes)
            rows.append(
                (size, digest, hashes[: self.sketch_size], self.min_overlaps(size))
            )
        return list(zip(*rows))

    def is_similar[Counts: (np.ndarray, Column)](
        self, n_shared: Counts, n_union: Counts
    ) -> Counts:
        """Test intersection and union sizes against the Jaccard threshold, without rounding."""
        numerator, denominator = self._fraction
        return n_shared * denominator >= n_union * numerator

    def min_overlaps(self, size: int) -> int:
        """Return the minimum number of adjacent hash pairs a sketch shares with a near-duplicate.

        Each hash present in only one set can break two pairs. This gives a hard bound for a set
        that fits in its sketch; for larger sets, the sketch is a random sample of the union.
        """
        numerator, denominator = self._fraction
        max_unshared = size * (denominator - numerator) // numerator
        guaranteed_overlaps = min(size, self.sketch_size) - 1 - 2 * max_unshared
        return max(
            1,
            guaranteed_overlaps,
            self._likely_overlaps if size >= self.sketch_size else 0,
        )

    def estimate_test(
        self, sizes: Sequence[int], sketches: Sequence[np.ndarray]
    ) -> PairPredicate:
        """Build a predicate that filters candidate pairs by shared hashes in their union sketch."""
        numerator, denominator = self._fraction
        sizes = np.array(sizes)
        sketch_matrix = np.full((len(sketches), self.sketch_size), _MISSING_HASH)
        for row, sketch in zip(sketch_matrix, sketches):
            row[: len(sketch)] = sketch

        def predicate(query: int, candidates: np.ndarray) -> np.ndarray:
            query_sketch = sketches[query]
            candidate_sketches = sketch_matrix[candidates]
            query_ranks = np.searchsorted(query_sketch, candidate_sketches)
            is_shared = (
                query_sketch.take(query_ranks, mode="clip") == candidate_sketches
            )
            union_ranks = (
                np.arange(self.sketch_size) + query_ranks - is_shared.cumsum(axis=1) + 1
            )
            n_shared = (is_shared & (union_ranks < self.sketch_size)).sum(axis=1)
            smaller = np.minimum(sizes[query], sizes[candidates])
            larger = np.maximum(sizes[query], sizes[candidates])
            overlap = is_shared.sum(axis=1)
            exact_mask = self.is_similar(overlap, smaller + larger - overlap)
            approx_mask = (n_shared >= self._likely_shared) & (
                smaller * denominator >= larger * numerator
            )
            return np.where(larger <= self.sketch_size, exact_mask, approx_mask)

        return predicate

    def exact_test(self, texts: Sequence[str]) -> PairPredicate:
        """Build an exact Jaccard predicate that compares full shingle sets instead of hashes."""
        shingle_ids, id_counter = {}, count()
        shingle_sets = []
        for text in texts:
            words = text.encode().lower().split()
            width = min(self.shingle_words, len(words))
            shingles = zip(*(words[start:] for start in range(width)))
            encoded = np.fromiter(
                map(shingle_ids.setdefault, shingles, id_counter), np.int64
            )
            shingle_sets.append(_sorted_distinct(encoded))
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        in_query = np.zeros(next(id_counter), bool)

        def predicate(query: int, candidates: np.ndarray) -> np.ndarray:
            in_query[shingle_sets[query]] = True
            is_shared = in_query[
                np.concatenate([shingle_sets[i] for i in candidates.tolist()])
            ]
            in_query[shingle_sets[query]] = False
            starts = np.cumsum(sizes[candidates]) - sizes[candidates]
            n_shared = np.add.reduceat(is_shared, starts, dtype=np.int64)
            return self.is_similar(
                n_shared, sizes[query] + sizes[candidates] - n_shared
            )

        return predicate

    @functools.cached_property
    def _fraction(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @functools.cached_property
    def _likely_shared(self) -> int:
        """The ``miss_chance`` quantile of the number of shared hashes in a union sketch."""
        n, p = self.sketch_size, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    @functools.cached_property
    def _likely_overlaps(self) -> int:
        """The ``miss_chance`` quantile of the number of adjacent pairs of shared hashes."""
        p = self.threshold
        last_shared, last_unshared = np.zeros((2, self.sketch_size + 1))
        last_unshared[0] = 1
        for _ in range(self.sketch_size):
            last_shared, last_unshared = (
                p * (np.roll(last_shared, 1) + last_unshared),
                (1 - p) * (last_shared + last_unshared),
            )
        return int((np.cumsum(last_shared + last_unshared) <= self.miss_chance).sum())


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` words to 63 bits, using a single hash function."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    combined = np.zeros(n_shingles, np.uint64)
    for start in range(width):
        combined = combined * GOLDEN_RATIO + word_hashes[start : start + n_shingles]
    return (mix64(combined) >> np.uint64(1)).view(np.int64)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
