import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.building import make_alert, create_df
from tests.comparing import assert_same_rows
from txnrisk import frames, schemas
from txnrisk.operators import monitor, ordering
from txnrisk.operators.monitor_history import counts_history
from txnrisk.plans import monitoring
from txnrisk.sources.tables import read_table
from txnrisk.session import session_setting


@pytest.fixture(autouse=True)
def many_small_partitions(spark):
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "9"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@pytest.mark.parametrize("size", [0, 1, 2_000])
def test_row_numbers_are_contiguous_across_partitions(spark, size):
    rows = [(random.Random(n).choice([0, 0, 0, 1, 2]), n) for n in range(size)]
    sorted_df = create_df(spark, rows, "tier int, id int").orderBy("tier", "id")
    expected = [(*row, row_number) for row_number, row in enumerate(sorted(rows), 1)]
    assert_same_rows(ordering.with_global_row_number(sorted_df, "place"), expected)


@pytest.mark.parametrize("size", [0, 1, 2_000])
def test_row_numbering_reports_row_count(spark, size):
    counts = []
    ordering.with_global_row_number(
        spark.range(size).orderBy(F.desc("id")), "place", counts.append
    )
    assert counts == [size]


def test_running_totals_span_partitions_and_sections(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SECTION_BITS", 4)
    rng = random.Random(5)
    rows, expected = [], []
    for group, size in {"hot": 1_500, "small": 20, "single": 1}.items():
        values = [rng.randint(-5, 9) for _ in range(size)]
        group_rows = [(group, -step, value) for step, value in enumerate(values)]
        rows += group_rows
        expected += [
            (*row, running_total, sum(values))
            for row, running_total in zip(group_rows, accumulate(values))
        ]
    df = create_df(spark, rows, "name string, step int, x int")
    totals_df = ordering.with_running_totals(df, ["x"], [F.desc("step")], ["name"])
    assert_same_rows(
        totals_df.select("name", "step", "x", "running_x", "total_x"), expected
    )


def test_trailing_sums_account_for_calendar_gaps(spark):
    daily_df = create_df(
        spark, [(-1, 1), (0, 10), (2, 100), (9, 1000)], "day bigint, x bigint"
    )
    assert_same_rows(
        ordering.with_trailing_sums(daily_df, "day", ["x"], nearest=1, farthest=2),
        [(-1, 1, 0), (0, 10, 1), (2, 100, 10), (9, 1000, 0)],
    )


@pytest.mark.parametrize(
    ("view_size", "broadcast_limit"), [(1, 10**6), (7, 0), (150, 10**6)]
)
def test_counts_history_matches_sequential_replay(
    spark, monkeypatch, view_size, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(view_size)
    levels = ["HIGH RISK", "MEDIUM RISK", "NORMAL", None]
    alerts = [
        make_alert(
            n,
            rng.choice([600, 600 + rng.random(), rng.randrange(9_000)]),
            rng.choice(levels),
        )
        for n in rng.sample(range(10_000), 600)
    ]
    expected = {}
    sorted_alerts = sorted(alerts, key=lambda row: (row[7], row[0]))
    for end, latest_alert in enumerate(sorted_alerts, 1):
        view = sorted_alerts[max(0, end - view_size) : end]
        view_levels = [row[6] for row in view]
        minute = latest_alert[7].replace(second=0, microsecond=0)
        counts = (
            len(view),
            view_levels.count("HIGH RISK"),
            view_levels.count("MEDIUM RISK"),
        )
        expected[minute] = (minute, *counts, view[0][7])
    history_df = counts_history(
        create_df(spark, alerts, schemas.ALERT_SCHEMA), view_size
    )
    assert_same_rows(history_df, list(expected.values()))


def test_high_risk_alerts_outside_view_are_excluded(spark):
    high_risk_alerts = [
        make_alert(9, 0, "HIGH RISK"),
        make_alert(1, 5, "HIGH RISK"),
        make_alert(2, 5, "HIGH RISK"),
    ]
    alerts_df = create_df(
        spark, [*high_risk_alerts, make_alert(3, 5)], schemas.ALERT_SCHEMA
    )
    assert_same_rows(monitor.headline_counts(alerts_df, view_size=2), [(2, 1, 0)])
    high_risk_df = monitor.latest_high_risk(alerts_df, view_size=2)
    assert_same_rows(high_risk_df.select("high_rank", "alert_id"), [(1, 2)])


@pytest.mark.parametrize("limit", [1, 3_100, 10_000])
def test_prefiltering_log_preserves_latest_alerts(spark, odd_tables, limit):
    expected_df = monitor.latest_alerts(
        read_table(spark, odd_tables, "alert_log"), limit
    )
    assert_same_rows(monitoring.latest_alerts(spark, odd_tables, limit), expected_df)


def test_missing_log_returns_empty_view(spark, tmp_path):
    latest_df = monitoring.latest_alerts(spark, str(tmp_path))
    assert latest_df.isEmpty() and latest_df.columns == [
        *schemas.ALERT_COLUMNS,
        "recency",
    ]
    assert_same_rows(monitoring.monitor_tier_counts(spark, str(tmp_path)), [(0, 0, 0)])
