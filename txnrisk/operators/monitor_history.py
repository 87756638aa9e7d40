"""Point-in-time live view counts as of the end of each minute in the alert log.

At any time, the view covers a range of whole seconds plus the latest alerts of one earlier
*boundary* second. Whole seconds are computed from running totals of per-second counts. Individual
alerts are ranked only within boundary seconds, one per minute, which avoids a global sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.frames import broadcast_if_small
from txnrisk.functions.clock import DAY, MINUTE, period_start
from txnrisk.functions.risk import HIGH_RISK, MEDIUM_RISK, in_tier
from txnrisk.operators.monitor import VIEW_SIZE, newest_first
from txnrisk.operators.ordering import with_running_totals
from txnrisk.sources.scratch import materialize

# Number of salt buckets in each top-N stage, to handle skewed boundary seconds. Each bucket emits
# at most the view size in alerts, so every stage bounds the input of the next.
BOUNDARY_SALTS = (2_048, 8)


def counts_history(alerts: DataFrame, view_size: int = VIEW_SIZE) -> DataFrame:
    """Compute counts over the latest ``view_size`` alerts as of the end of each non-empty minute."""
    alert_flags = alerts.select(
        "alert_id",
        "logged_at",
        F.unix_seconds("logged_at").alias("second"),
        F.when(in_tier(HIGH_RISK), 1).otherwise(0).alias("high"),
        F.when(in_tier(MEDIUM_RISK), 1).otherwise(0).alias("medium"),
    )
    boundaries = materialize(
        _view_boundaries_per_minute(_counts_per_second(alert_flags), view_size)
    )
    return boundaries.join(
        _rank_boundary_alerts(alert_flags, boundaries), ["second", "depth"]
    ).select(
        period_start("minute", MINUTE).alias("minute_start"),
        "total_alerts",
        (F.col("high_after_edge") + F.col("high_in_edge")).alias("high_alerts"),
        (F.col("medium_after_edge") + F.col("medium_in_edge")).alias("medium_alerts"),
        F.col("logged_at").alias("oldest_at"),
    )


def _counts_per_second(alert_flags: DataFrame) -> DataFrame:
    """Compute per-second counts and running totals over the log (at most 86,400 rows per day)."""
    second_counts = alert_flags.groupBy("second").agg(
        F.count("*").alias("alerts"),
        F.sum("high").alias("high"),
        F.sum("medium").alias("medium"),
    )
    day = F.floor(F.col("second") / DAY)
    return with_running_totals(
        second_counts, ["alerts", "high", "medium"], ["second"], section=day
    )


def _view_boundaries_per_minute(second_counts: DataFrame, view_size: int) -> DataFrame:
    """Find each minute's boundary ``second``, its alerts in view (``depth``) and the counts after it.

    This is an as-of join on alert position in the log. Seconds and minutes are partitioned into
    blocks of ``view_size`` positions, so a block has at most ``3 * view_size`` rows.
    """

    def get_block_index(position: Column) -> Column:
        return F.floor((position - 1) / view_size)

    running_total_cols = ["running_alerts", "running_high", "running_medium"]
    last_position = F.col("running_alerts")
    # A view includes at most ``view_size`` alerts from one second, spanning at most two blocks.
    min_visible_position = last_position - F.least("alerts", F.lit(view_size)) + 1
    boundary_candidates = second_counts.select(
        F.explode(
            F.sequence(
                get_block_index(min_visible_position), get_block_index(last_position)
            )
        ).alias("block"),
        last_position.alias("place"),
        F.struct("second", *running_total_cols).alias("edge"),
    )
    start_position = F.greatest(last_position - view_size + 1, F.lit(1))
    view_starts = (
        second_counts.groupBy(F.floor(F.col("second") / MINUTE).alias("minute"))
        .agg(*(F.max(name).alias(name) for name in running_total_cols))
        .withColumns(
            {"block": get_block_index(start_position), "place": start_position}
        )
    )
    as_of_window = (
        Window.partitionBy("block")
        .orderBy(F.desc("place"), F.asc_nulls_first("minute"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        boundary_candidates.unionByName(view_starts, allowMissingColumns=True)
        .withColumn("edge", F.last("edge", ignorenulls=True).over(as_of_window))
        .filter(F.col("minute").isNotNull())
        .selectExpr(
            "minute",
            "edge.second",
            "edge.running_alerts - place + 1 as depth",
            "running_alerts - place + 1 as total_alerts",
            "running_high - edge.running_high as high_after_edge",
            "running_medium - edge.running_medium as medium_after_edge",
        )
    )


def _rank_boundary_alerts(alert_flags: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Rank the latest alerts in each boundary second as ``depth``, with running tier counts."""
    max_depths = boundaries.groupBy("second").agg(F.max("depth").alias("deepest"))
    candidates = alert_flags.join(
        broadcast_if_small(max_depths, boundaries.count()), "second"
    )
    for num_salts in BOUNDARY_SALTS:
        salted_rank = F.row_number().over(
            Window.partitionBy("second", "salt").orderBy(*newest_first())
        )
        candidates = (
            candidates.withColumn(
                "salt", F.pmod(F.xxhash64("alert_id"), F.lit(num_salts))
            )
            .repartition("second", "salt")
            .withColumn("depth", salted_rank)
            .filter("depth <= deepest")
        )
    running_window = (
        Window.partitionBy("second")
        .orderBy(*newest_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return candidates.select(
        "second",
        "logged_at",
        F.row_number().over(running_window).alias("depth"),
        F.sum("high").over(running_window).alias("high_in_edge"),
        F.sum("medium").over(running_window).alias("medium_in_edge"),
    )
