"""Test WARC write/read round trips and check the capture index against an in-memory sort."""

import gzip
import hashlib
import random
from collections import Counter

import pytest

from tests.building import at
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import PAGE_SCHEMA, create_df_with_extra_columns
from tests.test_task_retries import fail_first_task_attempt
from txnrisk.llm import warc
from txnrisk.llm.capture_index import index_captures, merge_runs, url_key

LONG_TEXT = random.Random(0).randbytes(200_000).hex()
WARC_LIKE_TEXT = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 3
# Each entry is (page, expected record type, ID of the page a revisit record refers to).
PAGES = [
    ((9, "http://a.example/", "é" * 50), "revisit", 3),
    ((3, "http://a.example/x y\r\nWARC-Type: revisit", "é" * 50), "response", None),
    ((None, None, "é" * 50), "revisit", 3),
    ((4, "http://b.example/", "x" * 99), "response", None),
    ((5, "http://b.example/", "x" * 99), "response", None),
    ((6, "", None), "response", None),
    ((7, "http://c.example/", ""), "response", None),
    *[((1, "http://c.example/ü", LONG_TEXT), "response", None)] * 2,
    ((2, "http://c.example/", LONG_TEXT), "revisit", 1),
    ((8, "http://d.example/", WARC_LIKE_TEXT), "response", None),
]


def test_archive_round_trip_preserves_pages_with_task_retries(spark, tmp_path):
    archive_dir = str(tmp_path / "an archive")
    pages_df = fail_first_task_attempt(
        create_df_with_extra_columns(spark, [page for page, *_ in PAGES], PAGE_SCHEMA)
    )
    warc.write_archive(pages_df, archive_dir, file_bytes=600)
    records_df = warc.resolve_revisits(warc.read_archive(spark, archive_dir))

    expected = []
    for (page_id, _, html), record_type, refers_to in PAGES:
        payload = (html or "").encode()
        stored_payload = payload if record_type == "response" else None
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (page_id, record_type, refers_to, len(payload), digest, stored_payload)
        )
    columns = (
        "page_id record_type refers_to payload_bytes payload_digest payload".split()
    )
    assert_same_rows(records_df.select(*columns), expected)

    for row in records_df.collect():
        gzip_member = (tmp_path / "an archive" / row.filename).read_bytes()[
            row.offset :
        ][: row.length]
        record = gzip.decompress(gzip_member).decode()
        assert record.startswith(f"WARC/1.1\r\nWARC-Type: {row.record_type}")


def test_truncated_archive_raises(spark, tmp_path):
    warc.write_archive(
        create_df_with_extra_columns(spark, [(1, "u", "text")], PAGE_SCHEMA),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(file.read_bytes()[:-5])
    with pytest.raises(Exception, match="ends inside the record"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_capture_index_is_sorted_with_skewed_urls(spark, tmp_path):
    rng = random.Random(1)
    urls = ["https://www.hot.example/"] * 3 + [
        "http://hot.example/a b",
        "http://é.example",
        None,
    ]
    timestamps = [None, *map(at, range(9))]
    rows = [
        (page_id, rng.choice(urls), "x", rng.choice(timestamps))
        for page_id in range(300)
    ]
    pages_df = create_df_with_extra_columns(
        spark, rows + rows[:5], f"{PAGE_SCHEMA}, seen timestamp"
    )
    warc.write_archive(pages_df, str(tmp_path), captured_at="seen")
    index_df = index_captures(
        warc.read_archive(spark, str(tmp_path)), range_captures=20
    )

    columns = "url_key captured_at record_id position capture_number captures".split()
    entries = to_tuples(index_df.orderBy("position").select(*columns))
    running_counts = Counter()
    totals = Counter(entry[0] for entry in entries)
    assert (
        len(entries) == 305 and entries == sorted(entries) and entries[-1][1] == at(8)
    )
    for position, (key, _, _, *actual) in enumerate(entries, 1):
        running_counts[key] += 1
        assert actual == [position, running_counts[key], totals[key]]


def test_empty_input_returns_empty_index(spark, tmp_path):
    warc.write_archive(
        create_df_with_extra_columns(spark, [], PAGE_SCHEMA), str(tmp_path)
    )
    assert warc.resolve_revisits(
        index_captures(warc.read_archive(spark, str(tmp_path)))
    ).isEmpty()


@pytest.mark.parametrize("ways", [0, 1, 2, 3, 8, 13])
def test_loser_tree_merges_any_number_of_runs(ways):
    rng = random.Random(ways)
    runs = [sorted(rng.choices(range(20), k=rng.randrange(8))) for _ in range(ways)]
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org:443/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://someone@blog.example.org.:8080", "org,example,blog:8080)/"),
        ("not a url", "not%20a%20url"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key
