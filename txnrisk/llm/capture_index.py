"""Build a globally sorted index of web captures with an external merge sort.

Each task sorts its partition into a run. Sampled keys split the key space into ranges of roughly
equal size, and for each range one task merges the matching slices of all runs with a loser tree.
Sort keys end with the record's archive location, so even a single hot URL can span many ranges.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from txnrisk.functions.numbers import nested_literal
from txnrisk.llm.joins import with_group_aggregates
from txnrisk.llm.tasks import map_columns, vectorize_row_function
from txnrisk.llm.warc_format import format_date
from txnrisk.sources.scratch import materialize, materialize_result

CAPTURES_PER_RANGE = 4096
# Past this limit, ranges grow in size instead of number, which bounds the collected key sample.
MAX_RANGES = 1 << 16

_SAMPLES_PER_RANGE = 16
_INDEX_COLUMNS = ("url_key", "position", "capture_number", "captures")
_URL = re.compile(
    r"""(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(?:www\d*\.)?(?P<host>[^/?#]*?)\.?
        (?P<port>:\d*)?(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:\#.*)?""",
    re.VERBOSE,
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
_SEPARATORS = re.compile(r"[\x00-\x20]")


def index_captures(
    records_df: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Index the records from ``read_archive`` by ``url_key`` and time, dropping their payloads.

    Adds ``url_key``, ``position`` (1-based, global), ``capture_number`` (1-based, per URL) and
    ``captures`` (the URL's capture count). Ties are broken by ``record_id``, then by archive
    location. A null URL gets an empty key, and null timestamps sort first.
    """
    entry = F.struct("*").alias("entry")
    entries_df = records_df.drop("payload", *_INDEX_COLUMNS).select(entry)

    def build_index() -> DataFrame:
        runs_df = materialize(_build_sorted_runs(entries_df))
        merged_df = materialize(
            _merge_ranges(
                _assign_ranges(runs_df, _sample_range_bounds(runs_df, range_captures))
            )
        )

        range_sizes = dict(merged_df.groupBy("range").count().collect())
        ordered_sizes = (
            range_sizes.get(range_id, 0)
            for range_id in range(max(range_sizes, default=0))
        )
        range_starts = nested_literal(
            list(accumulate(ordered_sizes, initial=1)), "array<bigint>"
        )
        position = range_starts[F.col("range")] + F.col("place")
        key = F.substring_index("sort_key", " ", 1)
        indexed_df = merged_df.select(
            "entry", key.alias("url_key"), position.alias("position")
        )
        url_aggregates = F.min("position").alias("first"), F.count("*").alias(
            "captures"
        )
        numbered_df = with_group_aggregates(
            indexed_df, ["url_key"], *url_aggregates
        ).withColumn("capture_number", F.col("position") - F.col("first") + 1)
        return numbered_df.select("entry.*", *_INDEX_COLUMNS)

    return materialize_result(build_index)


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style key, so variants match and a domain's pages sort together.

    ``https://www.Example.org/a?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.
    """
    url = _SEPARATORS.sub(lambda match: quote(match[0]), url).lower()
    if not (parts := _URL.fullmatch(url)):
        return url
    host = ",".join(reversed(parts["host"].split(".")))
    is_default_port = parts["port"] in (None, ":", _DEFAULT_PORTS.get(parts["scheme"]))
    port = "" if is_default_port else parts["port"]
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){parts['path'] or '/'}{query}"


def merge_runs[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Perform a k-way merge of sorted runs with a loser tree.

    Each internal node stores the run that lost the comparison there, so the winning run's next item
    is compared only along its leaf-to-root path, once per level.
    """
    cursors = [iter(run) for run in runs]
    heads = [next(cursor, None) for cursor in cursors]
    num_runs = len(cursors)

    def has_smaller_head(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in reversed(range(1, num_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(cursors[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if has_smaller_head(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _build_sorted_runs(entries_df: DataFrame) -> DataFrame:
    def build_sort_key(
        url: str | None, epoch_seconds: int | None, tiebreaker: str
    ) -> tuple[str]:
        date = "" if epoch_seconds is None else format_date(epoch_seconds)
        return (f"{url_key(url or '')} {date} {tiebreaker}",)

    offset = F.lpad("entry.offset", 19, "0")
    tiebreaker = F.concat_ws(" ", "entry.record_id", "entry.filename", offset)
    key_columns = ["entry.url", F.unix_seconds("entry.captured_at"), tiebreaker]
    keyed_df = map_columns(
        entries_df,
        ["entry"],
        key_columns,
        "sort_key string",
        lambda: vectorize_row_function(build_sort_key),
    )
    return keyed_df.sortWithinPartitions("sort_key").withColumns(
        {"run": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )


def _sample_range_bounds(runs_df: DataFrame, range_captures: int) -> np.ndarray:
    stride = max(
        max(range_captures, runs_df.count() // MAX_RANGES) // _SAMPLES_PER_RANGE, 1
    )
    sample_df = runs_df.select("sort_key").where(
        F.pmod(F.xxhash64("sort_key"), stride) == 0
    )
    keys = np.sort(sample_df.toArrow()["sort_key"].to_numpy())
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _assign_ranges(runs_df: DataFrame, range_bounds: np.ndarray) -> DataFrame:
    def find_range_ids(keys: pa.Array) -> list[np.ndarray]:
        return [np.searchsorted(range_bounds, keys.to_numpy(zero_copy_only=False))]

    return map_columns(
        runs_df, runs_df.columns, ["sort_key"], "range int", lambda: find_range_ids
    )


def _merge_ranges(runs_df: DataFrame) -> DataFrame:
    """Merge the sorted runs within each range and renumber ``place`` from 0."""
    arrow_schema = to_arrow_schema(runs_df.schema)

    def merge_range(table: pa.Table) -> pa.Table:
        # The shuffle may interleave the slices, so sort by ``place`` to restore each run's order.
        original_order = np.argsort(table["place"].to_numpy())
        run_starts = (
            np.flatnonzero(np.diff(table["run"].to_numpy()[original_order])) + 1
        )
        keys = table["sort_key"].to_numpy()
        slices = [zip(keys[run], run) for run in np.split(original_order, run_starts)]
        merged = table.take([row_index for _, row_index in merge_runs(slices)]).cast(
            arrow_schema
        )
        positions = pa.array(np.arange(merged.num_rows))
        return merged.set_column(merged.column_names.index("place"), "place", positions)

    return runs_df.groupBy("range").applyInArrow(merge_range, runs_df.schema)
