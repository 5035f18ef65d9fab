"""Streaming jobs over the click and visit logs and the campaign feed.

* hourly click counts: every micro-batch adds its partial counts;
* click deduplication: a micro-batch is compared with the stored clicks of its event days;
* validated ingest of visits and of campaign feed files: stateless routing of
  each micro-batch into a table and a quarantine.

Every sink is exactly-once across restarts: batches write partitions keyed by the
micro-batch id, so a replayed batch replaces what it wrote before.
No job has a watermark, so rows may be late by any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.operators import campaigns as camp
from footfall.operators import quality
from footfall.plans.tables import ReceivedEvents
from footfall.sources.campaign_feed import reader_options
from footfall.sources.runs import add_run, read_runs
from footfall.streaming.attribution import read_landing, run_batches

HOURLY_COUNT = StructType().add("campaignId", "string").add("hour_start", "long").add("clicks", "long").add("batch_id", "long")

# ---------------------------------------------------------------------------
# Hourly click counts
# ---------------------------------------------------------------------------


def run_hourly_click_counts(
    spark: SparkSession, clicks_dir: str, table_path: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count landed clicks per campaign and hour; return the current counts.

    Each batch adds its own counts, and a group's count is their sum, so a
    click may be late by any time.
    """

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        hour = (F.floor(F.col("clickTs") / 3600) * 3600).alias("hour_start")
        counts = batch.groupBy("campaignId", hour).agg(F.count(F.lit(1)).alias("clicks"))
        add_run(counts.withColumn("batch_id", F.lit(batch_id)), table_path, "batch_id")

    run_batches(read_landing(spark, clicks_dir, schemas.CLICK, max_files_per_trigger), add_counts, checkpoint_dir)
    return current_hourly_counts(spark, table_path)


def current_hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    counts = read_runs(spark, table_path, HOURLY_COUNT, "batch_id")
    return counts.groupBy("campaignId", "hour_start").agg(F.sum("clicks").alias("clicks"))


# ---------------------------------------------------------------------------
# Click deduplication
# ---------------------------------------------------------------------------


def run_click_dedup(
    spark: SparkSession, clicks_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each distinct landed click once to ``output_dir``; return the output's rows.

    A batch is compared with the stored clicks of its own event days, so a
    repeated click is recognised however late it comes. Nulls count as equal.
    """
    stored = ReceivedEvents(spark, output_dir, schemas.CLICK, "clickTs")

    def add_new(batch: DataFrame, batch_id: int) -> None:
        known = stored.before(batch_id, stored.days(batch)).withColumn("is_new", F.lit(False))
        clicks = batch.withColumn("is_new", F.lit(True)).unionByName(known).groupBy(*batch.columns).agg(F.bool_and("is_new").alias("is_new"))
        stored.add(batch_id, clicks.where("is_new").drop("is_new"))

    run_batches(read_landing(spark, clicks_dir, schemas.CLICK, max_files_per_trigger), add_new, checkpoint_dir)
    return stored.rows()


# ---------------------------------------------------------------------------
# Validated ingest
# ---------------------------------------------------------------------------


def _route(stream: DataFrame, split, table_path: str, quarantine_path: str, checkpoint_dir: str) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = split(batch)
        add_run(bad.withColumn("batch_id", F.lit(batch_id)), quarantine_path, "batch_id")
        add_run(good.withColumn("batch_id", F.lit(batch_id)), table_path, "batch_id")

    run_batches(stream, write_batch, checkpoint_dir)


def _current(spark: SparkSession, path: str, schema) -> DataFrame:
    return read_runs(spark, path, StructType([*schema]).add("batch_id", "long"), "batch_id").drop("batch_id")


def run_visit_ingest(
    spark: SparkSession,
    visits_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append usable landed visits to a table and the rest to a quarantine; return the table."""

    def split(batch: DataFrame):
        checked = quality.validate_visits(batch)
        return checked.usable, checked.quarantine

    _route(
        read_landing(spark, visits_dir, schemas.VISIT, max_files_per_trigger),
        split,
        table_path,
        quarantine_path,
        checkpoint_dir,
    )
    return _current(spark, table_path, schemas.VISIT)


def read_feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of campaign feed CSV files landing in ``folder`` under the fixed schema."""
    reader = spark.readStream.schema(schemas.CAMPAIGN_RAW).options(**reader_options())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def run_feed_cleaning(
    spark: SparkSession,
    feed_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean campaign feed files as they land; malformed rows go to the quarantine. Returns the clean table."""

    def split(batch: DataFrame):
        result = camp.split(batch)
        return result.valid, result.quarantine

    stream = read_feed_stream(spark, feed_dir, max_files_per_trigger)
    _route(stream, split, table_path, quarantine_path, checkpoint_dir)
    return _current(spark, table_path, schemas.CAMPAIGN_CLEAN)
