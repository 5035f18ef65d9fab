"""footfall: click-to-store attribution and campaign-feed cleaning on Spark.

Every public function either takes DataFrames and returns a lazy DataFrame built
from Spark's own expressions, or takes ``(spark, tables_dir)`` and reads the four
input tables (``ad_clicks``, ``store_visits``, ``campaign_ref``,
``campaign_perf``) from Parquet under ``tables_dir``. Library code never creates
a session, never changes session settings and never collects whole tables.
"""

__all__ = ["schemas"]
