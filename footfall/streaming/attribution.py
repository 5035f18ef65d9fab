"""Streaming attribution with Structured Streaming.

Clicks and visits arrive as files in two landing folders. Each micro-batch goes
through the incremental merge of ``footfall.plans.tables``: its clicks meet all
visits received so far and its visits all earlier clicks, read from tables stored
by event day. There is no watermark, so no row is too late to count, and what a
batch reads depends on the days it holds, not on the length of history.

Everything is written under the batch id, so a batch replayed after a restart
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.functions.columns import rounded_mean_hours
from footfall.operators.attribution import DEFAULT_WINDOW_HOURS
from footfall.plans.tables import IncrementalAttribution
from footfall.sources.runs import add_run, read_runs

CHAIN_PARTIAL = (
    StructType().add("chainName", "string").add("userId", "string").add("pairs", "long").add("delay_seconds", "long").add("batch_id", "long")
)
LATE_EVENT = (
    StructType([*schemas.CLICK])
    .add("storeId", "string")
    .add("visitTs", "long")
    .add("outcome", "string")
    .add("lateness_seconds", "long")
    .add("batch_id", "long")
)


def read_landing(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_batches(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint_dir: str, hold: bool = True) -> None:
    """Apply a function to every micro-batch of what has landed, then stop; a rerun goes on from there.

    With ``hold``, a batch is kept in memory or on local disk meanwhile. A function that
    only writes it once or twice is faster without, as reading the files again costs less.
    """

    def held(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    query = stream.writeStream.foreachBatch(held if hold else apply).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def _merge_landed(
    merger: IncrementalAttribution,
    clicks_dir: str,
    visits_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None,
    then: Callable[[int], None] = lambda batch_id: None,
) -> None:
    clicks = read_landing(merger.spark, clicks_dir, schemas.CLICK, max_files_per_trigger)
    visits = read_landing(merger.spark, visits_dir, schemas.VISIT, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merger.apply_batch(batch_id, *_logs(batch))
        then(batch_id)

    run_batches(_one_stream(clicks, visits), apply, checkpoint_dir, hold=False)


def _one_stream(clicks: DataFrame, visits: DataFrame) -> DataFrame:
    """Both logs in one stream, so that a batch number covers both."""
    received = [c for c in clicks.columns if c == "receivedTs"]
    return clicks.select(
        F.lit(True).alias("isClick"), "userId", F.col("campaignId").alias("other"), F.col("clickTs").alias("ts"), *received
    ).union(visits.select(F.lit(False), "userId", "storeId", "visitTs", *received))


def _logs(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clicks and the visits of a batch of ``_one_stream``."""
    clicks, visits = batch.where("isClick"), batch.where("NOT isClick")
    return (
        clicks.select("userId", F.col("other").alias("campaignId"), F.col("ts").alias("clickTs")),
        visits.select("userId", F.col("other").alias("storeId"), F.col("ts").alias("visitTs")),
    )


def run_attribution_stream(
    spark: SparkSession,
    clicks_dir: str,
    visits_dir: str,
    campaigns: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    max_hours: float = DEFAULT_WINDOW_HOURS,
) -> DataFrame:
    """Process everything that has landed (then stop) and return all attributed visits so far.

    Rerunning with the same checkpoint resumes after the last committed batch
    without emitting any pair twice.
    """
    merger = IncrementalAttribution(spark, output_dir, campaigns, max_hours)
    _merge_landed(merger, clicks_dir, visits_dir, checkpoint_dir, max_files_per_trigger)
    return merger.table()


def chain_partials(pairs: DataFrame) -> DataFrame:
    """Per (chain, user) partial sums that add up to the chain statistics."""
    return pairs.groupBy("chainName", "userId").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.col("visitTs") - F.col("clickTs")).alias("delay_seconds"),
    )


def chain_stats_from_partials(partials: DataFrame) -> DataFrame:
    """Chain statistics (pairs, exact distinct users, rounded mean delay) from partial sums."""
    per_user = partials.groupBy("chainName", "userId").agg(
        F.sum("pairs").alias("pairs"), F.sum("delay_seconds").alias("delay_seconds")
    )
    stats = per_user.groupBy("chainName").agg(
        F.sum("pairs").alias("total_attributed_visits"),
        F.count(F.lit(1)).alias("unique_users"),
        F.sum("delay_seconds").alias("delay_seconds"),
    )
    return stats.select(
        "chainName",
        F.col("total_attributed_visits").cast("long").alias("total_attributed_visits"),
        "unique_users",
        rounded_mean_hours("delay_seconds", "total_attributed_visits").alias("avg_delay_hours"),
    )


def run_chain_report_stream(
    spark: SparkSession,
    clicks_dir: str,
    visits_dir: str,
    campaigns: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-chain attribution statistics current as files land; return the current statistics."""
    merger, partials = IncrementalAttribution(spark, output_dir, campaigns), f"{output_dir}/chain_partials"

    def add_partials(batch_id: int) -> None:
        added = chain_partials(merger.batch_pairs(batch_id)).withColumn("batch_id", F.lit(batch_id))
        add_run(added, partials, "batch_id")

    _merge_landed(merger, clicks_dir, visits_dir, checkpoint_dir, max_files_per_trigger, add_partials)
    return current_chain_stats(spark, partials)


def current_chain_stats(spark: SparkSession, partials_table: str) -> DataFrame:
    return chain_stats_from_partials(read_runs(spark, partials_table, CHAIN_PARTIAL, "batch_id"))


def run_on_time_attribution(
    spark: SparkSession,
    clicks_dir: str,
    visits_dir: str,
    campaigns: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    click_limit: int = 172_800,
    visit_limit: int = 259_200,
) -> DataFrame:
    """Attribute rows received in time; write rows received more than a limit of seconds late to a quarantine.

    Lateness is the row's own receivedTs minus its event time, so the order of
    files does not matter. Returns both outputs in one frame: ``outcome`` is
    ``attributed``, ``late_click`` or ``late_visit``, and columns that do not
    apply are null.
    """
    merger, quarantine = IncrementalAttribution(spark, output_dir, campaigns), f"{output_dir}/late"
    clicks = read_landing(spark, clicks_dir, schemas.CLICK_FEED, max_files_per_trigger)
    visits = read_landing(spark, visits_dir, schemas.VISIT_FEED, max_files_per_trigger)
    lateness = F.col("receivedTs") - F.col("ts")
    is_late = lateness > F.when(F.col("isClick"), click_limit).otherwise(visit_limit)

    def apply(batch: DataFrame, batch_id: int) -> None:
        late = batch.where(is_late).select(
            F.when(F.col("isClick"), "late_click").otherwise("late_visit").alias("outcome"),
            "userId",
            F.when(F.col("isClick"), F.col("other")).alias("campaignId"),
            F.when(~F.col("isClick"), F.col("other")).alias("storeId"),
            F.when(F.col("isClick"), F.col("ts")).alias("clickTs"),
            F.when(~F.col("isClick"), F.col("ts")).alias("visitTs"),
            lateness.alias("lateness_seconds"),
            F.lit(batch_id).alias("batch_id"),
        )
        add_run(late, quarantine, "batch_id")
        merger.apply_batch(batch_id, *_logs(batch.where(~is_late)))

    run_batches(_one_stream(clicks, visits), apply, checkpoint_dir)
    pairs = merger.table().select(F.lit("attributed").alias("outcome"), "*")
    late = read_runs(spark, quarantine, LATE_EVENT, "batch_id").drop("batch_id")
    both = pairs.unionByName(late, allowMissingColumns=True)
    return both.select(*pairs.columns, "lateness_seconds")
