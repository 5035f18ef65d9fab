"""The two batch jobs, as run by a scheduler: attribution report and campaign cleaning.

Each job reads its inputs under fixed schemas, prints what an operator checks
(counts, a preview, the statistics) and is retried once if it fails; a retry
recomputes from the inputs, so it gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import campaigns as camp
from footfall.plans.attribution_reports import AttributionReport, run_attribution_report
from footfall.retry import run_with_retry
from footfall.sources.campaign_feed import read_campaign_csv
from footfall.sources.tables import read_attribution_inputs

DEFAULT_CAMPAIGN_CSV = "data/raw/marketing_campaign_performance.csv"


def attribution_job(spark: SparkSession, tables_dir: str, max_hours: float = 72.0) -> AttributionReport:
    """Attribute visits, print the count, a 10-row preview and the chain statistics."""

    def run() -> AttributionReport:
        clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir)
        return run_attribution_report(clicks, visits, campaigns, max_hours)

    return run_with_retry(run)


def campaign_job(spark: SparkSession, input_path: str = DEFAULT_CAMPAIGN_CSV, multi_line: bool = True) -> DataFrame:
    """Clean the CSV feed strictly: fail on any malformed row, else show 10 rows and print the count.

    A feed whose fields hold no line breaks can be read with ``multi_line=False``:
    many tasks then share a large file, which otherwise goes through one.
    """

    def run() -> DataFrame:
        result = camp.clean_strict(read_campaign_csv(spark, input_path, multi_line))
        # Counting first scans every row, so a malformed row fails the run
        # before anything is shown.
        valid = result.count()
        result.show(10, truncate=False)
        print(f"valid campaign rows: {valid}")
        return result

    return run_with_retry(run)
