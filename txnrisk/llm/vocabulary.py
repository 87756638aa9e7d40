"""Pretrained BPE vocabularies and exact tokenization with per-word caching.

A *span* is a word with its leading whitespace, or the punctuation following a word. Most tokenizers
encode spans independently, so a task can cache each span's tokens and concatenate them to encode a
text. Token IDs are packed into one binary value of little-endian unsigned 32-bit integers, the
format used for training.
"""

import functools
import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from txnrisk.llm.text_blocks import TextBlock

ID_TYPE = np.dtype("<u4")
# Each lookup scans the entire span cache, so texts are tokenized in large blocks.
TOKENIZING_BLOCK_BYTES = 5 << 20
SPAN_CACHE_BYTES = 16 << 20

_SPANS_PER_CALL = 1024
_OFFSET_BYTES = 8
# Split pattern used by word-level vocabularies. None of its alternatives matches whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_IS_WIDE_SPACE_MARK = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xC2))
# Lowest UTF-8 lead byte of any combining character.
_FIRST_COMBINING_BYTE = 0xCC
_FIRST_THREE_BYTE_CHARACTER = 0x800
_CLOSING_MARKS = ".,;:!?"


def read_tokenizer_json(filename: str, base_dir: str | None = None) -> str:
    """Read a ``tokenizers`` file as JSON text to ship with tasks, so executors need no local copy.

    Relative paths are resolved against ``base_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = (
        Path(filename)
        if os.path.isabs(filename)
        else Path(base_dir or os.environ["TOKENIZER_DIR"], filename)
    )
    return path.read_text(encoding="utf-8")


class SpanCache:
    """Size-bounded cache of a function's results for the most frequently used spans."""

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        value_type: pa.DataType,
        capacity_bytes: int = SPAN_CACHE_BYTES,
    ):
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._spans = pa.array([], pa.large_binary())
        self._values = pa.array([], value_type)
        self._uses = np.empty(0, np.int64)

    def look_up(self, spans: pa.LargeBinaryArray) -> pa.Array:
        """Return the result for each span, computing it on a cache miss."""
        encoded = spans.dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        # Probe the block with the cached spans, so a hash table is only built for the block.
        row_codes = (
            pc.index_in(self._spans, value_set=distinct).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(row_codes >= 0)
        cache_rows = np.full(len(distinct), -1)
        cache_rows[row_codes[hits]] = hits

        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(self._spans) + np.arange(len(misses))
        self._add(distinct.take(misses))
        self._uses[cache_rows] += np.bincount(codes, minlength=len(distinct))
        results = self._values.take(cache_rows).take(codes)
        if self._spans.nbytes + self._values.nbytes > self._capacity_bytes:
            self._forget_least_used()
        return results

    def _add(self, spans: pa.LargeBinaryArray) -> None:
        texts = spans.cast(pa.large_string())
        batch_starts = range(0, len(spans), _SPANS_PER_CALL)
        values = (
            self._compute(texts.slice(i, _SPANS_PER_CALL).to_pylist())
            for i in batch_starts
        )
        self._values = pa.concat_arrays([self._values, *values])
        self._spans = pa.concat_arrays([self._spans, spans])
        self._uses = np.concatenate([self._uses, np.zeros(len(spans), np.int64)])

    def _forget_least_used(self) -> None:
        """Evict entries down to 75% of capacity, keeping the spans with the most uses per byte."""
        sizes = pc.binary_length(self._spans).to_numpy() + _OFFSET_BYTES
        ranked_rows = np.argsort(sizes / self._uses)
        keep_ratio = (
            0.75 * self._capacity_bytes / (self._spans.nbytes + self._values.nbytes)
        )
        keep_rows = np.sort(
            ranked_rows[np.cumsum(sizes[ranked_rows]) <= keep_ratio * sizes.sum()]
        )
        self._spans, self._values = self._spans.take(keep_rows), self._values.take(
            keep_rows
        )
        self._uses = self._uses[keep_rows]


class _SpanSplitter:
    """Splits texts into independent spans and canonicalizes those that tokenize identically.

    Fewer distinct spans in the corpus means fewer cache misses reach the tokenizer.
    """

    def __init__(self, config: dict, normalize: Callable[[str], str]):
        pre_tokenizer_type = next(
            _flatten_steps(config["pre_tokenizer"], "pretokenizers")
        )["type"]
        normalizers = [
            step["type"] for step in _flatten_steps(config["normalizer"], "normalizers")
        ]
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._drops_spaces = pre_tokenizer_type != "ByteLevel"
        self._drops_case = "Lowercase" in normalizers and not any(
            t[:1].isalpha() for t in added_tokens
        )
        punctuation = "" if pre_tokenizer_type == "WhitespaceSplit" else _CLOSING_MARKS
        reserved_chars = "".join(token + normalize(token) for token in added_tokens)
        self._marks = [ord(char) for char in punctuation if char not in reserved_chars]
        # Lookup table keyed by a text's last two bytes: whether it ends in a letter once normalized.
        self._ends_in_letter = np.zeros((256, 256), bool)
        for char in map(chr, range(_FIRST_THREE_BYTE_CHARACTER)):
            self._ends_in_letter[..., *char.encode()] = normalize(char).isalpha()

    def cuts(self, block: TextBlock) -> np.ndarray:
        """Return unsorted offsets of whitespace after a word and punctuation after a letter."""
        data, is_space = block.data, block.is_space()
        space_offsets = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        may_follow_unicode_space = _IS_WIDE_SPACE_MARK[data[space_offsets - 2]]
        split_offsets = [space_offsets[~may_follow_unicode_space]]
        for punct_byte in self._marks:
            offsets = np.flatnonzero(data[1:] == punct_byte) + 1
            split_offsets.append(
                offsets[self._ends_in_letter[data[offsets - 2], data[offsets - 1]]]
            )
        return np.concatenate(split_offsets)

    def respelled(self, block: TextBlock) -> TextBlock:
        """Normalize whitespace and lowercase word-initial letters where tokens are unaffected."""
        data = block.data.copy()
        is_space = block.is_space()
        if self._drops_spaces:
            np.putmask(data, is_space, ord(" "))
        if self._drops_case:
            is_upper = data[1:-1] - np.uint8(ord("A")) < 26
            # Some accents compose with a lowercase letter but not with its uppercase form.
            is_unaccented = data[2:] < _FIRST_COMBINING_BYTE
            data[1:-1][is_space[:-2] & is_upper & is_unaccented] += ord("a") - ord("A")
        return TextBlock(data, block.offsets)


class Vocabulary:
    """Tokenizer wrapper that applies no truncation or padding and adds no BOS/EOS tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        normalizer = self.tokenizer.normalizer
        self.normalize = str if normalizer is None else normalizer.normalize_str
        is_splittable = _spans_are_independent(config)
        self._cutter = _SpanSplitter(config, self.normalize) if is_splittable else None
        added_tokens = config["added_tokens"]
        literal_tokens = (
            t for t in added_tokens if not (t["normalized"] or t["single_word"])
        )
        self._separator = next(literal_tokens, None) if is_splittable else None
        self._ends_word = _word_end_flags(config) if is_splittable else None
        self._ids = SpanCache(self._encode_spans, pa.large_binary())

    def spans(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return a flat array of all spans and each text's offset into it.

        If the tokenizer's tokens can cross whitespace, each text is treated as a single span.
        """
        block = TextBlock.of(texts)
        is_boundary = np.zeros(len(block.data) + 1, bool)
        if self._cutter is not None:
            is_boundary[self._cutter.cuts(block)] = True
            block = self._cutter.respelled(block)
        is_boundary[block.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return block.cut(bounds), np.searchsorted(bounds, block.offsets)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text as packed token IDs. Null text produces an empty value."""
        spans, offsets = self.spans(texts)
        ids = TextBlock.of(self._ids.look_up(spans))
        return ids.cut(ids.offsets[offsets])

    def encode_one(self, text: str) -> bytes:
        """Encode a single text as packed token IDs, bypassing the span cache."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, ID_TYPE).tobytes()

    def decode(self, packed_ids: pa.Array) -> Sequence[str]:
        """Decode packed token IDs to text, keeping special tokens and skipping unknown IDs."""
        block = TextBlock.of(packed_ids)
        ids = block.data.view(ID_TYPE)
        offsets = block.offsets // ID_TYPE.itemsize
        if self.tokenizer.decoder is None and ids.max(initial=0) < len(self._tokens):
            # Without a decoder, the tokenizer joins tokens with spaces.
            tokens = self._tokens.take(ids)
            if not tokens.null_count:
                return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")
        return [
            self.tokenizer.decode(text_ids.tolist(), skip_special_tokens=False)
            for text_ids in np.split(ids, offsets[1:-1])
        ]

    @functools.cached_property
    def _tokens(self) -> pa.StringArray:
        all_ids = range(self.tokenizer.get_vocab_size())
        return pa.array(map(self.tokenizer.id_to_token, all_ids), pa.string())

    def _encode_spans(self, spans: list[str]) -> pa.LargeBinaryArray:
        is_word = np.array([span.lstrip(" ").isalpha() for span in spans])
        words = list(compress(spans, is_word))
        non_words = list(compress(spans, ~is_word))
        encoded = self._encode_any(non_words), self._encode_words(
            words
        ) or self._encode_any(words)
        packed_ids = pa.concat_arrays([_pack_spans(ids, ends) for ids, ends in encoded])
        return packed_ids.take(np.argsort(np.argsort(is_word, kind="stable")))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode words as one space-separated string (the fastest path).

        Returns None unless each word has exactly one end-of-word token.
        """
        if self._ends_word is None:
            return None
        ids = self._ids_of(" ".join(word.lstrip(" ") for word in words))
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else None

    def _encode_any(self, spans: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_joined(spans) or self._encode_apart(spans)

    def _encode_joined(self, spans: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode spans joined by a special token, which is faster than encoding them separately.

        Returns None if there is no usable separator token or a span contains it.
        """
        if self._separator is None:
            return None
        ids = self._ids_of(self._separator["content"].join([*spans, ""]))
        separator_indices = np.flatnonzero(ids == self._separator["id"])
        if len(separator_indices) != len(spans):
            return None
        return np.delete(ids, separator_indices), separator_indices - np.arange(
            len(spans)
        )

    def _encode_apart(self, spans: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self.tokenizer.encode(
            spans, is_pretokenized=True, add_special_tokens=False
        )
        ends = np.searchsorted(encoding.word_ids, np.arange(len(spans)), "right")
        return np.array(encoding.ids, ID_TYPE), ends

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


@functools.lru_cache(maxsize=1)
def load_vocabulary(definition: str) -> Vocabulary:
    """Return this worker's cached vocabulary, so its span cache is reused across tasks."""
    return Vocabulary(definition)


def _pack_spans(ids: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    bounds = np.append(0, ends) * ID_TYPE.itemsize
    return TextBlock(ids.view(np.uint8), bounds).cut(bounds)


def _word_end_flags(config: dict) -> np.ndarray | None:
    """Return a mask of end-of-word token IDs.

    Returns None unless spaces produce no tokens and every run of letters ends in such a token.
    """
    suffix = config["model"].get("end_of_word_suffix")
    vocab = config["model"]["vocab"]
    pre_tokenizer, *byte_steps = _flatten_steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    # An added token containing an ASCII digit or symbol cannot match inside a run of letters.
    if (
        not (suffix and byte_steps)
        or pre_tokenizer["type"] == "ByteLevel"
        or any(symbol + suffix not in vocab for symbol in ByteLevel.alphabet())
        or not all(
            re.search("[!-@]", token["content"]) for token in config["added_tokens"]
        )
    ):
        return None
    flags = np.zeros(max(vocab.values()) + 1, bool)
    flags[[token_id for token, token_id in vocab.items() if token.endswith(suffix)]] = (
        True
    )
    return flags


def _spans_are_independent(config: dict) -> bool:
    """Return whether every tokenizer step is known to respect word boundaries."""
    pre_tokenizers = list(_flatten_steps(config["pre_tokenizer"], "pretokenizers"))
    return (
        bool(pre_tokenizers)
        and _splits_on_whitespace(pre_tokenizers[0])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(
            map(_is_span_local, _flatten_steps(config["normalizer"], "normalizers"))
        )
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


def _flatten_steps(step: dict | None, children_key: str) -> Iterator[dict]:
    if step is not None:
        yield from step[children_key] if step["type"] == "Sequence" else [step]


def _splits_on_whitespace(step: dict) -> bool:
    match step:
        case {"type": "Whitespace" | "WhitespaceSplit"} | {
            "type": "ByteLevel",
            "use_regex": True,
        }:
            return True
        case {
            "type": "Split",
            "behavior": "Removed",
            "invert": True,
            "pattern": pattern,
        }:
            return pattern == {"Regex": _WORD_PATTERN}
    return False


def _is_span_local(step: dict) -> bool:
    collapse_whitespace_step = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return (
        step["type"] in ("NFC", "NFD", "Lowercase") or step == collapse_whitespace_step
    )
