"""Build document fingerprints from closed syncmers and match them by position.

A k-mer (here, k consecutive code points) is a closed syncmer if its smallest substring of length
s occurs at its start or end (Edgar, "Syncmers are more sensitive than minimizers for
selecting conserved k-mers in biological sequences", 2021). Selection depends only on the k-mer, so
a passage has the same anchors in every text that contains it. Any k - s consecutive k-mers include
a syncmer, so every shared passage of at least 2k - s - 1 code points is detected.

A fingerprint is a Base64 encoding of the anchors in text order. Each anchor is stored as its offset
from the previous anchor and a 32-bit hash.
"""

import base64
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from txnrisk.llm.tasks import map_columns, vectorize_row_function
from txnrisk.llm.text_blocks import GOLDEN_RATIO, mix64

_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATCH_TYPE = "struct<likeness: double, spans: array<struct<start: long, other_start: long, length: long>>>"
_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class Syncmers:
    """Syncmer fingerprinting with k-mer length ``k`` and s-mer length ``s``, in code points."""

    k: int = 32
    s: int = 6

    def __post_init__(self):
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("s must be positive, and k from 1 to 255 longer than s")

    def fingerprints(self, texts: Sequence[str]) -> list[str]:
        """Fingerprint each text. A text too short to contain a syncmer is hashed as one anchor."""
        offsets = np.cumsum([0, *map(len, texts)])
        starts, hashes = self._select(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        )
        anchors = np.empty(len(starts), _ANCHOR_DTYPE)
        anchors["gap"], anchors["hash"] = np.diff(starts, prepend=0), hashes
        first_indices = np.searchsorted(starts, offsets[:-1])
        end_indices = np.searchsorted(starts, offsets[1:] - self.k, "right")
        results = []
        for text, offset, first, end in zip(texts, offsets, first_indices, end_indices):
            if first < end:
                text_anchors = anchors[first:end]
                text_anchors["gap"][0] = starts[first] - offset
            else:
                text_anchors = np.array(
                    [(0, xxhash.xxh32_intdigest(text.encode()))], _ANCHOR_DTYPE
                )
            results.append(base64.b64encode(text_anchors.tobytes()).decode())
        return results

    def match(self, fingerprint: str, *others: str) -> tuple[tuple[float, list], ...]:
        """Return the similarity and shared spans between ``fingerprint`` and each of ``others``.

        The n-th occurrence of an anchor is paired with its n-th occurrence in the other text.
        Similarity is the Jaccard index of the anchor occurrences. Adjacent pairs with the same
        relative offset form a span, from the first pair's start to k past the last pair's start.
        """
        keys, starts = _sorted_anchor_keys(fingerprint)
        matches = []
        for other_keys, other_starts in map(_sorted_anchor_keys, others):
            other_indices = np.searchsorted(other_keys, keys)
            is_matched = other_keys.take(other_indices, mode="clip") == keys
            left_pos = starts[is_matched]
            right_pos = other_starts[other_indices[is_matched]]
            similarity = len(left_pos) / (len(keys) + len(other_keys) - len(left_pos))
            matches.append(
                (similarity, self._spans(left_pos, right_pos) if len(left_pos) else [])
            )
        return tuple(matches)

    def _select(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the closed syncmers in ``code_points``."""
        n_kmers = len(code_points) - self.k + 1
        max_offset = self.k - self.s
        if n_kmers < 1:
            return np.empty(0, np.int64), np.empty(0, np.uint32)
        smer_hashes = np.zeros(n_kmers + max_offset, np.uint32)
        for offset in range(self.s):
            smer_hashes ^= code_points[offset : offset + len(smer_hashes)]
            smer_hashes *= _HASH_MULTIPLIER
        minima, width = smer_hashes, 1
        while width <= max_offset:
            step = min(width, max_offset + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = np.flatnonzero(
            (smer_hashes[:n_kmers] == minima) | (smer_hashes[max_offset:] == minima)
        )
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, max_offset, self.s), max_offset):
            hashes = hashes * GOLDEN_RATIO + smer_hashes[starts + offset]
        return starts, mix64(hashes).astype(np.uint32)

    def _spans(
        self, left_pos: np.ndarray, right_pos: np.ndarray
    ) -> list[tuple[int, int, int]]:
        order = np.argsort(left_pos)
        left_pos, right_pos = left_pos[order], right_pos[order]
        gaps = np.diff(left_pos)
        boundaries = np.flatnonzero((gaps != np.diff(right_pos)) | (gaps > self.k)) + 1
        return [
            (
                int(left_pos[first]),
                int(right_pos[first]),
                int(left_pos[end - 1] - left_pos[first]) + self.k,
            )
            for first, end in pairwise([0, *boundaries, len(left_pos)])
        ]


def fingerprint_texts(
    df: DataFrame,
    text_cols: Mapping[str, Column | str],
    keep_cols: Sequence[str] = ("doc_id",),
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Return ``keep_cols`` plus one fingerprint column per ``text_cols`` entry, named by its key.

    Texts are processed in full, nulls are treated as empty, and equal texts get equal fingerprints.
    Null and duplicate ids get no special handling. No shuffle is required.
    """

    def compute(*columns: pa.Array) -> list[list[str]]:
        return [
            syncmers.fingerprints(column.fill_null("").to_pylist())
            for column in columns
        ]

    schema = ", ".join(f"{name} string" for name in text_cols)
    return map_columns(
        df, keep_cols, list(text_cols.values()), schema, lambda: compute, _BLOCK_BYTES
    )


def match_fingerprints(
    df: DataFrame,
    fingerprint: str,
    other_cols: Mapping[str, str],
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Match the ``fingerprint`` column against each fingerprint column in ``other_cols``.

    Each key names an output column to add or replace. It holds a ``likeness`` score from 0 to 1 and
    the shared ``spans`` (see ``Syncmers.match``). Null is treated as the empty text's fingerprint.
    """
    (empty_fingerprint,) = syncmers.fingerprints([""])

    def match_row(*fingerprints: str | None) -> tuple:
        return syncmers.match(*(value or empty_fingerprint for value in fingerprints))

    keep_cols = [name for name in df.columns if name not in other_cols]
    schema = ", ".join(f"{name} {_MATCH_TYPE}" for name in other_cols)
    input_cols = [fingerprint, *other_cols.values()]
    return map_columns(
        df, keep_cols, input_cols, schema, lambda: vectorize_row_function(match_row)
    )


def decode_anchors(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into anchor start positions and hashes, in text order."""
    anchors = np.frombuffer(base64.b64decode(fingerprint), _ANCHOR_DTYPE)
    return anchors["gap"].cumsum(dtype=np.int64), anchors["hash"].astype(np.int64)


def _sorted_anchor_keys(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted anchor keys (hash and occurrence index, packed) and their start positions."""
    starts, hashes = decode_anchors(fingerprint)
    sorted_anchors = np.sort(hashes << 31 | starts)
    hashes = sorted_anchors >> 31
    occurrence_indices = np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
    return hashes << 31 | occurrence_indices, sorted_anchors & ((1 << 31) - 1)
