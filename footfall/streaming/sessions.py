"""Click sessions that are written once, an hour after their last click.

A click is on time if it is received within half an hour, the longest pause inside a
session. So an hour after a session's last click no click on time can still extend
it. Time is the latest receipt seen: a stream that stands still closes nothing.

Clicks of sessions that are still open are handed from micro-batch to micro-batch in
a table partitioned by batch, like everything a batch writes. A batch replayed after
a stop reads what the one before it left open and writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.operators.sessions import DEFAULT_GAP_SECONDS, click_sessions
from footfall.sources.runs import add_run, read_runs
from footfall.streaming.attribution import read_landing, run_batches

SESSION = (
    StructType()
    .add("userId", "string")
    .add("session_start", "long")
    .add("session_end", "long")
    .add("clicks", "long")
    .add("campaigns", "long")
    .add("batch_id", "long")
)
OPEN_CLICK = StructType([*schemas.CLICK]).add("clock", "long").add("batch_id", "long")
SET_ASIDE = StructType([*schemas.CLICK_FEED]).add("outcome", "string").add("batch_id", "long")


class LiveSessions:
    """Sessions, clicks set aside and clicks of open sessions under one folder."""

    def __init__(self, spark: SparkSession, output_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS):
        self.spark, self.gap = spark, gap_seconds
        self.sessions, self.aside, self.open = (f"{output_dir}/{name}" for name in ("sessions", "set_aside", "open"))

    def _left_open(self, batch_id: int) -> DataFrame:
        return read_runs(self.spark, self.open, OPEN_CLICK, "batch_id", only=[batch_id]).drop("batch_id")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Set late clicks and those without a user aside, and write the sessions that have become final."""
        late = F.col("receivedTs") - F.col("clickTs") > self.gap
        reason = F.when(late, "late_click").when(F.col("userId").isNull(), "null_user")
        marked = batch.withColumn("outcome", reason).withColumn("batch_id", F.lit(batch_id))
        add_run(marked.where("outcome IS NOT NULL"), self.aside, "batch_id")
        before = self._left_open(batch_id - 1)
        clock = max((r[0] for r in (batch.agg(F.max("receivedTs")).first(), before.agg(F.max("clock")).first()) if r[0] is not None), default=0)
        clicks = before.drop("clock").union(marked.where("outcome IS NULL").select(*schemas.CLICK.names))
        sessions = click_sessions(clicks, self.gap)
        still_open = F.col("session_end") + 2 * self.gap > clock
        # A user's open sessions are the last ones, so their clicks are all from some time on.
        since = sessions.where(still_open).groupBy("userId").agg(F.min("session_start").alias("since"))
        kept = clicks.join(since, "userId").where("clickTs >= since").select(*schemas.CLICK.names)
        add_run(sessions.where(~still_open).withColumn("batch_id", F.lit(batch_id)), self.sessions, "batch_id")
        add_run(kept.withColumn("clock", F.lit(clock)).withColumn("batch_id", F.lit(batch_id)), self.open, "batch_id")

    def outputs(self, ended: bool = False) -> DataFrame:
        """All final outputs so far: ``outcome`` is ``session``, ``late_click`` or ``null_user``; other columns are null.

        Once the feed has ``ended``, the sessions still open are final too.
        """
        final = read_runs(self.spark, self.sessions, SESSION, "batch_id").drop("batch_id")
        if ended:
            last = read_runs(self.spark, self.open, OPEN_CLICK, "batch_id")
            done = read_runs(self.spark, self.aside, SET_ASIDE, "batch_id").select("batch_id").union(last.select("batch_id"))
            done = done.union(read_runs(self.spark, self.sessions, SESSION, "batch_id").select("batch_id")).agg(F.max("batch_id")).first()[0]
            final = final.union(click_sessions(last.where(F.col("batch_id") == done).select(*schemas.CLICK.names), self.gap))
        aside = read_runs(self.spark, self.aside, SET_ASIDE, "batch_id").drop("batch_id")
        outputs = final.withColumn("outcome", F.lit("session")).unionByName(aside, allowMissingColumns=True)
        return outputs.select("outcome", *SESSION.names[:-1], "campaignId", "clickTs", "receivedTs")


def run_live_sessions(
    spark: SparkSession, clicks_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None, ended: bool = False
) -> DataFrame:
    """Process all clicks that have landed (then stop) and return all final outputs so far.

    By default everything that has landed is one micro-batch, in which the order of
    files does not matter. With ``max_files_per_trigger``, files must land in about the
    order of receipt.
    """
    live = LiveSessions(spark, output_dir)
    run_batches(read_landing(spark, clicks_dir, schemas.CLICK_FEED, max_files_per_trigger), live.apply_batch, checkpoint_dir)
    return live.outputs(ended)
