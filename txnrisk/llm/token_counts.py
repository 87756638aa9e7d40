"""Count BPE tokens without materializing them.

Each word starts as a linked list of single symbols. A min-heap yields the lowest-ranked adjacent
pair to merge until no merges remain. The token count is the symbol count minus the merge count.
"""

import functools
import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tasks import map_columns
from txnrisk.llm.text_blocks import TextBlock, segment_sums
from txnrisk.llm.vocabulary import TOKENIZING_BLOCK_BYTES, SpanCache, Vocabulary

DEFAULT_LIMIT = 512

# With these options, the token count is not simply symbols minus merges.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(
    docs_df: DataFrame, definition: str, max_tokens: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` per row, without a shuffle.

    ``definition`` is the JSON of a byte-level BPE tokenizer, from ``read_tokenizer_json``. A
    special token in the text counts as one token. Null text has zero tokens and long text is not
    truncated. Rows with null or duplicate IDs are counted like any other.
    """
    _check_supported(json.loads(definition))
    counts_df = map_columns(
        docs_df,
        ["doc_id"],
        ["text"],
        "n_bytes long, n_tokens long",
        lambda: _load_counter(definition).measure,
        TOKENIZING_BLOCK_BYTES,
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count a word's BPE merges, applying the lowest rank first and breaking ties left to right."""
    get_rank = ranks.get
    initial_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, index) for index, rank in initial_ranks if rank is not None]
    heapify(heap)
    # The empty sentinel marks both ends: it follows the last symbol and is also index -1.
    symbols = [*symbols, ""]
    prev_index = list(range(-1, len(symbols)))
    next_index = prev_index[2:]
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        num_merges += 1
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
    return num_merges


class TokenCounter:
    """BPE token counter that uses the tokenizer only for normalization and pre-tokenization."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (t["content"] for t in config["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._vocabulary = Vocabulary(definition)
        self._normalize = self._vocabulary.normalize
        self._split = self._vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str
        self._counts = SpanCache(self._count_spans, pa.int64())

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte length and token count of each text."""
        spans, offsets = self._vocabulary.spans(texts)
        token_counts = segment_sums(self._counts.look_up(spans).to_numpy(), offsets)
        return np.diff(TextBlock.of(texts).offsets), token_counts

    def _count_spans(self, spans: list[str]) -> pa.Array:
        return pa.array([self._count_span(span) for span in spans], pa.int64())

    def _count_span(self, span: str) -> int:
        segments = self._special.split(span)
        count = len(segments) - 1
        for text in segments:
            for word, _ in self._split(self._normalize(text)):
                count += len(word)
                if len(word) > 1:
                    count -= count_merges(
                        [*word[:-1], word[-1] + self._word_end], self._ranks
                    )
        return count


@functools.lru_cache(maxsize=1)
def _load_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("Tokens can be counted only for a byte-level BPE tokenizer")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in config["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
    if unsupported:
        raise ValueError(
            f"Tokens cannot be counted with the tokenizer option {unsupported[0]}"
        )
