"""BPE encoding and decoding, with chunk deduplication so that shared text is encoded only once.

Content-defined chunking splits each text using a rolling hash. Boundaries depend only on nearby
bytes, so duplicates and long quotations produce the same chunks at any offset. A chunk that occurs
more than once in the corpus is encoded for one owner document and reused by the others. Boundaries
can fall inside words, so a window around each one is re-encoded and expanded until its tokens match
those on both sides.

Only digests are shuffled to find duplicate chunks. Texts are compressed and shuffled once.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tasks import map_columns, vectorize_row_function
from txnrisk.llm.text_blocks import TextBlock, mix64
from txnrisk.llm.vocabulary import (
    ID_TYPE,
    TOKENIZING_BLOCK_BYTES,
    Vocabulary,
    load_vocabulary,
)
from txnrisk.sources.scratch import materialize

AVERAGE_CHUNK_BYTES = 1024

_WINDOW_BYTES = 16
_WINDOW_BASE = 0x01000193
_BYTE_HASH_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_HASH_BLOCK_BYTES = 1 << 16
# The initial boundary window covers the split word plus one whole word on each side.
_INITIAL_CONTEXT_WORDS = 2
# Texts roughly double in size when decompressed.
_PACKED_BLOCK_BYTES = TOKENIZING_BLOCK_BYTES // 2


def encode_documents(
    docs_df: DataFrame,
    definition: str,
    chunk_bytes: int = AVERAGE_CHUNK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Encode each document, returning ``doc_id``, packed token ``ids`` and ``reused_bytes``.

    ``reused_bytes`` counts the text bytes whose tokens came from shared chunks. The ids exactly
    match the tokenizer's output for the full text. Null text is treated as empty and has no tokens.
    Rows with a null or duplicate ``doc_id`` are encoded normally, and empty input returns no rows.
    ``decode`` adds the ``text`` from ``decode_documents`` without a second Python worker per task.
    """
    keyed_df = docs_df.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row"), "text"
    )

    def make_encoder() -> _ChunkEncoder:
        return _ChunkEncoder(load_vocabulary(definition), chunk_bytes)

    def hash_chunks(texts: pa.Array) -> list[list]:
        return [
            [
                list(map(_digest, chunks))
                for chunks in split_into_chunks(texts, chunk_bytes)
            ]
        ]

    digests_df = map_columns(
        keyed_df, ["row"], ["text"], "chunks array<binary>", lambda: hash_chunks
    )
    occurrences_df = materialize(digests_df).select(
        "row", F.explode("chunks").alias("digest")
    )
    chunk_owners_df = (
        occurrences_df.groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min("row").alias("row"))
        .filter(F.col("copies") > 1)
        .groupBy("row")
        .agg(F.collect_list("digest").alias("owned"))
    )
    # Both joins below use the same columns of this DataFrame, so they reuse a single shuffle.
    compressed_df = map_columns(
        keyed_df, ["doc_id", "row"], ["text"], "packed binary", _make_compressor
    )
    shared_chunks_df = map_columns(
        compressed_df.join(chunk_owners_df, "row"),
        ["doc_id"],
        ["row", "packed", "owned"],
        "chunks array<struct<digest: binary, ids: binary>>",
        lambda: make_encoder().encode_owned,
        _PACKED_BLOCK_BYTES,
    ).select(F.inline("chunks"))
    shared_by_doc_df = (
        occurrences_df.join(shared_chunks_df, "digest")
        .groupBy("row")
        .agg(F.collect_set(F.struct("digest", "ids")).alias("given"))
    )
    return map_columns(
        compressed_df.join(shared_by_doc_df, "row", "left"),
        ["doc_id"],
        ["packed", "given"],
        "ids binary, reused_bytes long" + (", text string" if decode else ""),
        lambda: (
            make_encoder().assemble_and_decode if decode else make_encoder().assemble
        ),
        _PACKED_BLOCK_BYTES,
    )


def decode_documents(encoded_df: DataFrame, definition: str) -> DataFrame:
    """Replace packed ``ids`` with decoded ``text``, keeping special tokens. Null decodes to ''."""

    def make_decoder():
        vocabulary = load_vocabulary(definition)
        return lambda ids: [vocabulary.decode(ids)]

    passthrough_columns = [
        name for name in encoded_df.columns if name not in ("ids", "text")
    ]
    return map_columns(
        encoded_df, passthrough_columns, ["ids"], "text string", make_decoder
    )


def split_into_chunks(texts: pa.Array, average_bytes: int) -> list[list[bytes]]:
    """Split texts between characters wherever the preceding 16 bytes hash below a threshold."""
    block = TextBlock.of(texts)
    candidates = _find_candidate_boundaries(block.data, 2**32 // average_bytes)
    candidates = candidates[block.data[candidates] & 0xC0 != 0x80]
    text_start = block.offsets[np.searchsorted(block.offsets, candidates, "right") - 1]
    candidates = candidates[candidates - text_start >= _WINDOW_BYTES]
    # Enforce a minimum gap so that periodic text is not split at every repetition.
    candidates = candidates[np.diff(candidates, prepend=0) >= _WINDOW_BYTES]
    # Boundary re-encoding is anchored on spaces, so merge a chunk with no spaces into the next one.
    bounds = np.union1d(candidates, block.offsets)
    spaces_before = np.searchsorted(np.flatnonzero(block.data == ord(" ")), bounds)
    bounds = np.union1d(bounds[1:][np.diff(spaces_before) > 0], block.offsets)
    chunks = block.cut(bounds).to_pylist()
    return [
        chunks[start:end]
        for start, end in pairwise(np.searchsorted(bounds, block.offsets))
    ]


def merge_chunk_ids(
    vocabulary: Vocabulary,
    chunks: Sequence[Sequence[bytes]],
    chunk_ids: Sequence[Sequence[bytes]],
) -> list[bytes]:
    """Merge per-chunk token ids into ids for each full text, re-encoding around the boundaries."""
    texts = [b"".join(parts) for parts in chunks]
    spans_by_text = [
        list(pairwise(np.cumsum([len(part) for part in parts]).tolist()))
        for parts in chunks
    ]
    initial_windows = [
        part
        for text, spans in zip(texts, spans_by_text)
        for boundary, end in spans
        for part in _get_boundary_window(text, boundary, end, _INITIAL_CONTEXT_WORDS)
    ]
    initial_window_ids = iter(
        vocabulary.encode(pa.array(initial_windows, pa.large_binary())).to_pylist()
    )

    results = []
    for text, spans, parts in zip(texts, spans_by_text, chunk_ids):
        merged_ids = bytearray(parts[0] if parts else b"")
        for (boundary, end), next_ids in zip(spans, parts[1:]):
            context_words, (left_ids, right_ids, window_ids) = (
                _INITIAL_CONTEXT_WORDS,
                islice(initial_window_ids, 3),
            )
            while not _can_splice_window(
                merged_ids, next_ids, left_ids, right_ids, window_ids
            ):
                context_words *= 2
                window = _get_boundary_window(text, boundary, end, context_words)
                left_ids, right_ids, window_ids = (
                    vocabulary.encode_one(part.decode()) for part in window
                )
            merged_ids[len(merged_ids) - len(left_ids) :] = (
                window_ids + next_ids[len(right_ids) :]
            )
        results.append(bytes(merged_ids))
    return results


class _ChunkEncoder:
    """Per-task encoder that decompresses, chunks and tokenizes texts."""

    def __init__(self, vocabulary: Vocabulary, chunk_bytes: int):
        self._vocabulary = vocabulary
        self._chunk_bytes = chunk_bytes
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._last_row = None

    def encode_owned(
        self, row_keys: pa.Array, compressed_texts: pa.Array, owned_digests: pa.Array
    ) -> list[list]:
        """Encode the shared chunks each document owns, returning their digests and token ids."""
        owned_chunks = []
        for row_key, chunks, digests in zip(
            row_keys.to_pylist(), self._cut(compressed_texts), owned_digests.to_pylist()
        ):
            chunks_by_digest = {_digest(chunk): chunk for chunk in chunks}
            digests_to_encode = (
                [] if row_key == self._last_row else chunks_by_digest.keys() & digests
            )
            owned_chunks.append(
                {digest: chunks_by_digest[digest] for digest in digests_to_encode}
            )
            self._last_row = row_key
        ids = self._encode(
            chain.from_iterable(chunks.values() for chunks in owned_chunks)
        )
        return [[[(digest, next(ids)) for digest in chunks] for chunks in owned_chunks]]

    def assemble(
        self, compressed_texts: pa.Array, shared_chunks: pa.Array
    ) -> tuple[list[bytes], list[int]]:
        """Return each document's token ids and the number of bytes covered by shared chunks."""
        chunks = self._cut(compressed_texts)
        lookup_results = []
        for parts, entries in zip(chunks, shared_chunks.to_pylist()):
            ids_by_digest = {entry["digest"]: entry["ids"] for entry in entries or ()}
            lookup_results.append(
                [
                    (part, ids_by_digest.get(_digest(part)) if ids_by_digest else None)
                    for part in parts
                ]
            )
        new_ids = self._encode(
            part for parts in lookup_results for part, ids in parts if ids is None
        )
        chunk_ids = [
            [next(new_ids) if ids is None else ids for _, ids in parts]
            for parts in lookup_results
        ]
        reused_bytes = [
            sum(len(part) for part, ids in parts if ids is not None)
            for parts in lookup_results
        ]
        return merge_chunk_ids(self._vocabulary, chunks, chunk_ids), reused_bytes

    def assemble_and_decode(
        self, compressed_texts: pa.Array, shared_chunks: pa.Array
    ) -> tuple[Sequence, ...]:
        """Return the results of ``assemble`` along with the decoded text."""
        ids, reused_bytes = self.assemble(compressed_texts, shared_chunks)
        return (
            ids,
            reused_bytes,
            self._vocabulary.decode(pa.array(ids, pa.large_binary())),
        )

    def _cut(self, compressed_texts: pa.Array) -> list[list[bytes]]:
        texts = pa.array(
            [self._decompress(text) for text in compressed_texts.to_pylist()],
            pa.large_binary(),
        )
        return split_into_chunks(texts, self._chunk_bytes)

    def _encode(self, chunks: Iterator[bytes]) -> Iterator[bytes]:
        return iter(
            self._vocabulary.encode(
                pa.array(list(chunks), pa.large_binary())
            ).to_pylist()
        )


def _make_compressor():
    compress = zstandard.ZstdCompressor(level=3).compress
    return vectorize_row_function(lambda text: (compress((text or "").encode()),))


def _digest(chunk: bytes) -> bytes:
    return xxhash.xxh3_128_digest(chunk)


def _find_candidate_boundaries(data: np.ndarray, threshold: int) -> np.ndarray:
    """Return the offsets where the preceding window's polynomial hash is below ``threshold``."""
    candidates = [np.empty(0, np.int64)]
    for start in range(0, len(data) - _WINDOW_BYTES, _HASH_BLOCK_BYTES):
        hashes = _BYTE_HASH_TABLE.take(
            data[:-1][start : start + _HASH_BLOCK_BYTES + _WINDOW_BYTES - 1]
        )
        width = 1
        while width < _WINDOW_BYTES:
            hashes = (
                hashes[:-width] * np.uint32(pow(_WINDOW_BASE, width, 2**32))
                + hashes[width:]
            )
            width *= 2
        candidates.append(np.flatnonzero(hashes < threshold) + start + _WINDOW_BYTES)
    return np.concatenate(candidates)


def _get_boundary_window(
    text: bytes, boundary: int, end: int, context_words: int
) -> tuple[bytes, bytes, bytes]:
    """Return the left half, the right half and the whole of the window around a chunk boundary.

    The window extends up to ``context_words`` spaces in each direction.
    """
    window_start = window_end = boundary
    for _ in range(context_words):
        window_start = max(text.rfind(b" ", 0, window_start), 0)
        next_space = text.find(b" ", window_end + 1, end)
        window_end = end if next_space < 0 else next_space
    return (
        text[window_start:boundary],
        text[boundary:window_end],
        text[window_start:window_end],
    )


def _can_splice_window(
    merged_ids: bytearray,
    next_ids: bytes,
    left_ids: bytes,
    right_ids: bytes,
    window_ids: bytes,
) -> bool:
    """Check whether ``window_ids`` can replace ``left_ids`` and ``right_ids`` at a chunk boundary.

    Each half must encode to the same ids in isolation as within its chunk. Encoding the full window
    must also preserve the outermost token on each side, unless it covers all the ids on that side.
    """
    id_size = ID_TYPE.itemsize
    return (
        merged_ids.endswith(left_ids)
        and next_ids.startswith(right_ids)
        and (
            len(left_ids) == len(merged_ids)
            or bool(left_ids)
            and window_ids[:id_size] == left_ids[:id_size]
        )
        and (
            len(right_ids) == len(next_ids)
            or bool(right_ids)
            and window_ids[-id_size:] == right_ids[-id_size:]
        )
    )
