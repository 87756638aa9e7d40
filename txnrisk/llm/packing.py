"""Pack tokenized documents into training sequences with little padding.

Documents are split only when they exceed the sequence length. Only the histogram of piece lengths
is collected to the driver, where ``packing_plan`` computes the plan. Pieces are then numbered by
length using a distributed sort, and each piece's row number determines its sequence and slot.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.frames import create_small_df
from txnrisk.llm.packing_plan import DEFAULT_DEPTH, Pattern, plan_packing
from txnrisk.llm.tasks import map_columns
from txnrisk.llm.vocabulary import ID_TYPE, TOKENIZING_BLOCK_BYTES, load_vocabulary
from txnrisk.operators.ordering import with_global_row_number
from txnrisk.sources.scratch import broadcast_if_small, materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
PADDING_ID = 0
# Maximum number of length buckets. Bucketing wastes under two tokens per piece at 2,048 tokens.
LENGTH_CLASSES = 512

_SLOT_SCHEMA = (
    "size int, first_number long, repeats long, first_sequence long, slot int"
)


def split_into_pieces(
    docs: DataFrame,
    vocab_definition: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into full sequences and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and binary-encoded ``ids`` per piece.
    A null or empty text yields only ``end_id``. Rows with null or duplicate ids are also split.
    """
    width = ID_TYPE.itemsize
    end_token = np.array(end_id, ID_TYPE).tobytes()

    def split_tokens(ids: bytes) -> list[tuple]:
        n_tokens = len(ids) // width
        starts = range(0, n_tokens, sequence_tokens)
        parts = (
            ids[start * width : (start + sequence_tokens) * width] for start in starts
        )
        return [
            (start, len(part) // width, n_tokens, part)
            for start, part in zip(starts, parts)
        ]

    def init_task():
        encode = load_vocabulary(vocab_definition).encode
        return lambda texts: [
            [split_tokens(ids + end_token) for ids in encode(texts).to_pylist()]
        ]

    schema = (
        "pieces array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
    )
    tokenized = map_columns(
        docs, ["doc_id"], ["text"], schema, init_task, TOKENIZING_BLOCK_BYTES
    )
    return tokenized.select("doc_id", F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    depth: int = DEFAULT_DEPTH,
    length_classes: int = LENGTH_CLASSES,
) -> DataFrame:
    """Add (or replace) ``sequence_id`` and ``offset``, both zero-based and contiguous.

    ``pieces`` needs ``doc_id``, ``start`` and a ``length`` from 1 to ``sequence_tokens``; any other
    length raises ``ValueError``. Other columns are passed through. Pieces in the same length bucket
    are assigned in ``doc_id`` and ``start`` order, and duplicate rows each get their own slot.
    """
    bucket_width = -(-sequence_tokens // length_classes)
    capacity = sequence_tokens // bucket_width
    payload = pieces.drop("sequence_id", "offset")
    keyed_pieces = materialize(
        payload.select(
            F.monotonically_increasing_id().alias("key"), F.struct("*").alias("piece")
        )
    )
    length = F.col("length")
    length_bucket = F.least(F.ceil(length / bucket_width), F.lit(capacity))
    size = F.when(length.between(1, sequence_tokens), length_bucket)
    bucketed = keyed_pieces.select(
        "key", "piece.doc_id", "piece.start", "piece.length"
    ).withColumn("size", size.cast("int"))

    counts = dict(bucketed.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length from 1 to {sequence_tokens}"
        )
    histogram = np.array([counts.get(size, 0) for size in range(capacity + 1)])
    slots = create_small_df(
        pieces.sparkSession, _build_slots(plan_packing(histogram, depth)), _SLOT_SCHEMA
    )

    numbered = with_global_row_number(
        bucketed.orderBy("size", "doc_id", "start", "length", "key"), "number"
    )
    repeat_index = F.col("number") - F.col("first_number")
    sequence_window = Window.partitionBy("sequence_id").orderBy("slot")
    assignments = (
        numbered.join(F.broadcast(slots), "size")
        .filter((repeat_index >= 0) & (repeat_index < F.col("repeats")))
        .withColumn("sequence_id", F.col("first_sequence") + repeat_index)
        .select(
            "key",
            "sequence_id",
            (F.sum(length).over(sequence_window) - length).alias("offset"),
        )
    )
    return keyed_pieces.join(broadcast_if_small(assignments), "key").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    padding_id: int = PADDING_ID,
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, piece ``offsets`` and padded ``ids``.

    A sequence is padded to ``sequence_tokens`` unless its length is a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    padding = np.full(sequence_tokens, padding_id, ID_TYPE).tobytes()
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    target_bytes = padded_length(F.col("n_tokens"), sequence_tokens) * ID_TYPE.itemsize
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.substring(F.concat(ids, F.lit(padding)), 1, target_bytes.cast("int")).alias(
            "ids"
        ),
    )


def padded_length(n_tokens: Column, sequence_tokens: int = SEQUENCE_TOKENS) -> Column:
    """Return the padded length: ``n_tokens`` if it is a power of two, else ``sequence_tokens``."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_tokens)


def _build_slots(patterns: Sequence[Pattern]) -> list[dict]:
    """Build one row per pattern slot, mapping a range of piece numbers to a range of sequences."""
    slots, first_sequence = [], 0
    for lengths, repeats in patterns:
        common_fields = {"repeats": repeats, "first_sequence": first_sequence}
        slots += [
            {"size": size, "slot": slot, **common_fields}
            for slot, size in enumerate(lengths)
        ]
        first_sequence += repeats
    first_number = 1
    for slot in sorted(slots, key=lambda slot: slot["size"]):
        slot["first_number"] = first_number
        first_number += slot["repeats"]
    return slots
