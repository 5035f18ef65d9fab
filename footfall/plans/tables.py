"""Jobs that maintain tables: rerunnable writes, a keyed upsert and an incremental merge.

All of them write through ``footfall.sources.runs``: a rerun replaces the
partitions it writes again and nothing else, so running again on the same input,
also after a stop midway, gives the same table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.functions.columns import delay_hours, floor_div, utc_date
from footfall.operators import attribution as attr
from footfall.operators import campaigns as camp
from footfall.operators.campaigns import CLEAN_COLUMNS
from footfall.operators.joins import interval_join
from footfall.session import dataset_dir
from footfall.sources.runs import add_run, partition_values, read_runs
from footfall.sources.tables import read_attribution_inputs, read_campaign_perf

UPSERT_BUCKETS = 16

ATTRIBUTED_BY_DATE = StructType([*schemas.ATTRIBUTED_VISIT]).add("visit_date", "date")
ATTRIBUTED_BY_BATCH = StructType([*schemas.ATTRIBUTED_VISIT]).add("batch_id", "long")
LATEST_CAMPAIGN = StructType([*schemas.CAMPAIGN_CLEAN]).add("bucket", "integer")
QUARANTINED_CAMPAIGN = StructType([*schemas.CAMPAIGN_RAW]).add("reason", "string")

ATTRIBUTED_VISITS_WRITE_SQL = """
SELECT c.userId, c.campaignId, r.campaignName, r.chainName, v.storeId, c.clickTs, v.visitTs,
       (v.visitTs - c.clickTs) / 3600 AS delayHours,
       CAST(to_timestamp(v.visitTs) AT TIME ZONE 'UTC' AS DATE) AS visit_date
FROM ad_clicks c
JOIN store_visits v ON c.userId = v.userId
JOIN campaign_ref r ON r.campaignId = c.campaignId
WHERE v.visitTs - c.clickTs BETWEEN 0 AND 259200
"""


# ---------------------------------------------------------------------------
# Attributed visits, partitioned by visit date
# ---------------------------------------------------------------------------


def write_attributed_visits(attributed: DataFrame, table_path: str) -> None:
    """Write attributed visits partitioned by UTC visit date; replaces only the dates produced."""
    add_run(attributed.withColumn("visit_date", utc_date("visitTs")), table_path, "visit_date")


def attributed_visits_write(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Compute attributed visits, write them by visit date, and return the table's contents."""
    path = table_path or dataset_dir(spark, tables_dir, "attributed_visits")
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir)
    write_attributed_visits(attr.attribute(clicks, visits, campaigns), path)
    return read_runs(spark, path, ATTRIBUTED_BY_DATE, "visit_date")


# ---------------------------------------------------------------------------
# Clean campaign table and its quarantine
# ---------------------------------------------------------------------------


@dataclass
class CampaignTables:
    clean_path: str
    quarantine_path: str


def write_campaign_tables(raw: DataFrame, clean_path: str, quarantine_path: str) -> CampaignTables:
    """Write valid clean rows and quarantined raw rows; each rerun replaces both tables."""
    result = camp.split(raw)
    add_run(result.quarantine, quarantine_path)
    add_run(result.valid, clean_path)
    return CampaignTables(clean_path, quarantine_path)


def campaign_clean_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the performance feed into a clean table and a quarantine table; return the clean table."""
    base = out_dir or dataset_dir(spark, tables_dir, "campaigns")
    tables = write_campaign_tables(read_campaign_perf(spark, tables_dir), f"{base}/clean", f"{base}/quarantine")
    return read_runs(spark, tables.clean_path, schemas.CAMPAIGN_CLEAN)


# ---------------------------------------------------------------------------
# Latest row per campaign
# ---------------------------------------------------------------------------


def _bucket(col: str = "campaignId", buckets: int = UPSERT_BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def latest_per_campaign(rows: DataFrame) -> DataFrame:
    """One row per campaignId: the greatest date wins, then a fixed order over the other columns.

    The winner is the maximum of a struct led by the date, so it is the same
    whichever rows arrive together or twice; map-side partial aggregation keeps
    a heavily repeated campaign cheap.
    """
    others = [c for c in CLEAN_COLUMNS if c not in ("campaignId", "date")]
    best = rows.groupBy("campaignId").agg(F.max(F.struct("date", *others)).alias("best"))
    return best.select("campaignId", *[F.col(f"best.{c}").alias(c) for c in others], F.col("best.date").alias("date")).select(
        *CLEAN_COLUMNS
    )


def upsert_latest(rows: DataFrame, table_path: str, buckets: int = UPSERT_BUCKETS) -> None:
    """Upsert clean rows into a table keyed by campaignId, rewriting only the hash buckets touched."""
    incoming = rows.select(*CLEAN_COLUMNS).withColumn("bucket", _bucket(buckets=buckets))
    existing = current_latest(rows.sparkSession, table_path)
    if not existing.where(F.col("bucket") != _bucket(buckets=buckets)).isEmpty():
        raise ValueError(f"{table_path} was written with another number of buckets than {buckets}")
    # At most ``buckets`` rows: a proven bound for the broadcast.
    touched = incoming.select("bucket").distinct()
    both = existing.join(F.broadcast(touched), "bucket", "left_semi").select(*CLEAN_COLUMNS).union(incoming.drop("bucket"))
    add_run(latest_per_campaign(both).withColumn("bucket", _bucket(buckets=buckets)), table_path, "bucket")


def current_latest(spark: SparkSession, table_path: str) -> DataFrame:
    return read_runs(spark, table_path, LATEST_CAMPAIGN, "bucket")


def campaign_latest_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the valid clean rows into a one-row-per-campaign table; return the table."""
    path = table_path or dataset_dir(spark, tables_dir, "campaign_latest")
    upsert_latest(camp.split(read_campaign_perf(spark, tables_dir)).valid, path)
    return current_latest(spark, path).drop("bucket")


# ---------------------------------------------------------------------------
# Incremental attribution
# ---------------------------------------------------------------------------


class ReceivedEvents:
    """Event rows received batch by batch, stored by event day so that a batch reads only the days it can affect.

    Every partition holds one day's rows of one batch. A replayed batch replaces
    its own partitions, and rows of any lateness have a place. Rows without a
    time are not stored.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, time_col: str):
        self.spark, self.path, self.day = spark, path, floor_div(time_col, 86400)
        self.columns, self.time_col = schema.names, time_col
        self.schema = StructType([*schema]).add("day", "long").add("batch_id", "long")

    def days(self, rows: DataFrame) -> set[int]:
        """Event days of a batch: one number per day it covers."""
        return {r[0] for r in rows.where(F.col(self.time_col).isNotNull()).select(self.day).distinct().collect()}

    def added_days(self, batch_id: int) -> set[int]:
        """Event days of a batch once added, taken from the names of its folders."""
        return {int(value) for value in partition_values(self.spark, self.path, self.schema, f"day=*/batch_id={batch_id}", "day")}

    def before(self, batch_id: int, days: set[int]) -> DataFrame:
        """Rows of earlier batches whose event day is in ``days``."""
        stored = read_runs(self.spark, self.path, self.schema, "day", "batch_id", only=days)
        return stored.where(F.col("batch_id") < batch_id).select(*self.columns)

    def until(self, batch_id: int, days: set[int], is_new: str) -> DataFrame:
        """Rows of this batch, once added, and of earlier ones on ``days``; the column ``is_new`` tells them apart."""
        stored = read_runs(self.spark, self.path, self.schema, "day", "batch_id", only=days)
        return stored.where(F.col("batch_id") <= batch_id).select(*self.columns, (F.col("batch_id") == batch_id).alias(is_new))

    def add(self, batch_id: int, rows: DataFrame) -> None:
        timed = rows.where(F.col(self.time_col).isNotNull())
        add_run(timed.withColumn("day", self.day).withColumn("batch_id", F.lit(batch_id)), self.path, "day", "batch_id")

    def rows(self) -> DataFrame:
        return read_runs(self.spark, self.path, self.schema, "day", "batch_id").select(*self.columns)


class IncrementalAttribution:
    """An attributed-visit table kept current as clicks and visits arrive in numbered batches.

    Batch ``b`` adds the pairs that involve at least one of its rows:
    new clicks with all visits received so far (earlier batches and this one),
    and earlier clicks with the new visits. Of the earlier rows only the event
    days within the window of the batch's own days are read, so the cost of a
    batch does not grow with history, and rows may be late by any time.
    Everything a batch writes is keyed by its number, so re-applying a batch
    (say after a stop) replaces that batch's output with identical rows.
    """

    def __init__(self, spark: SparkSession, base_path: str, campaigns: DataFrame, max_hours: float = 72.0):
        self.spark = spark
        self.clicks = ReceivedEvents(spark, f"{base_path}/clicks", schemas.CLICK, "clickTs")
        self.visits = ReceivedEvents(spark, f"{base_path}/visits", schemas.VISIT, "visitTs")
        self.pairs_path = f"{base_path}/attributed"
        self.campaigns = campaigns
        self.max_hours = max_hours

    def _pairs(self, only: list[int] | None = None) -> DataFrame:
        return read_runs(self.spark, self.pairs_path, ATTRIBUTED_BY_BATCH, "batch_id", only=only)

    def finished_batches(self) -> list[int]:
        """Numbers of the batches that have stored pairs (a restart resumes after them)."""
        return sorted(r[0] for r in self._pairs().select("batch_id").distinct().collect())

    def apply_batch(self, batch_id: int, clicks: DataFrame, visits: DataFrame) -> None:
        # Inputs first, pairs last: the pairs mark the batch as done. Each input is read once.
        self.clicks.add(batch_id, clicks.select(*self.clicks.columns))
        self.visits.add(batch_id, visits.select(*self.visits.columns))
        click_days, visit_days = self.clicks.added_days(batch_id), self.visits.added_days(batch_id)
        span = range(math.ceil(self.max_hours / 24) + 1)
        led = self.clicks.until(batch_id, click_days | {day - k for day in visit_days for k in span}, "clickIsNew")
        seen = self.visits.until(batch_id, visit_days | {day + k for day in click_days for k in span}, "visitIsNew")
        # One join deals out every row once, whether its partner is new or old.
        candidates = interval_join(
            led, seen, key="userId", left_time="clickTs", right_time="visitTs", lower=0, upper=attr.window_seconds(self.max_hours)
        ).where("clickIsNew OR visitIsNew")
        pairs = attr.enrich(candidates.withColumn("delayHours", delay_hours()), self.campaigns)
        add_run(pairs.withColumn("batch_id", F.lit(batch_id)), self.pairs_path, "batch_id")

    def batch_pairs(self, batch_id: int) -> DataFrame:
        """The pairs that one batch added."""
        return self._pairs([batch_id]).select(*attr.ATTRIBUTED_COLUMNS)

    def table(self) -> DataFrame:
        return self._pairs().select(*attr.ATTRIBUTED_COLUMNS)


def merge_batches(
    spark: SparkSession, base_path: str, campaigns: DataFrame, batches, max_hours: float = 72.0
) -> DataFrame:
    """Apply ``(batch_id, clicks, visits)`` batches in order, skipping finished ones; return the table."""
    merger = IncrementalAttribution(spark, base_path, campaigns, max_hours)
    done = set(merger.finished_batches())
    for batch_id, clicks, visits in batches:
        if batch_id not in done:
            merger.apply_batch(batch_id, clicks, visits)
    return merger.table()
