"""Compare models from past training runs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import reports
from txnrisk.sources.metrics_files import read_report_texts

log = logging.getLogger(__name__)

# Maximum number of report names per warning. Use ``reports.unreadable_reports`` for the full list.
MAX_NAMES_IN_WARNING = 20


def compare_reported_models(spark: SparkSession, path: str) -> DataFrame:
    """Build a comparison table from all metrics reports under ``path``.

    Unreadable reports are skipped with a warning. A path with no reports also logs a warning and
    produces an empty DataFrame.
    """
    reports_df = read_report_texts(spark, path)
    unreadable_df = reports.unreadable_reports(reports_df).select("report_name")
    names = [row.report_name for row in unreadable_df.take(MAX_NAMES_IN_WARNING)]
    if names:
        total = (
            len(names) if len(names) < MAX_NAMES_IN_WARNING else unreadable_df.count()
        )
        log.warning(
            "Skipped %d unreadable metrics reports, such as %s", total, ", ".join(names)
        )
    elif reports_df.isEmpty():
        log.warning("There is no metrics report at %s; train a model first", path)
    return reports.comparison_table(reports.report_entries(reports_df))
