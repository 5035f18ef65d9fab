"""Streaming jobs end equal to the batch results, also across a stop and restart."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators import attribution as attr
from footfall.operators import campaigns as camp
from footfall.operators import quality
from footfall.operators.sessions import click_sessions
from footfall.plans.attribution_reports import chain_stats
from footfall.sources.campaign_feed import write_campaign_csv
from footfall.sources.tables import read_attribution_inputs, read_campaign_perf, read_click_feed
from footfall.streaming import attribution as stream_attr
from footfall.streaming import events as stream_events
from footfall.streaming.sessions import LiveSessions, run_live_sessions
from tests.support import rows_of, tables_dir


def _sorted(df):
    return sorted(rows_of(df), key=str)


def _land(df, folder, pieces, first=0, last=None):
    """Append pieces ``first..last-1`` of ``df`` (in stored order) as one file each."""
    order = Window.orderBy(F.monotonically_increasing_id())
    total = df.count()
    numbered = df.withColumn("piece", F.floor((F.row_number().over(order) - 1) * pieces / total))
    for p in range(first, pieces if last is None else last):
        numbered.where(F.col("piece") == p).drop("piece").coalesce(1).write.mode("append").parquet(folder)


def test_attribution_stream_survives_a_restart(spark, tmp_path):
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir("odd"))
    c_dir, v_dir = str(tmp_path / "clicks"), str(tmp_path / "visits")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _land(clicks, c_dir, 4, 0, 2)
    _land(visits, v_dir, 4, 0, 2)
    stream_attr.run_attribution_stream(spark, c_dir, v_dir, campaigns, out, ck)
    _land(clicks, c_dir, 4, 2)
    _land(visits, v_dir, 4, 2)
    result = stream_attr.run_attribution_stream(spark, c_dir, v_dir, campaigns, out, ck)
    assert _sorted(result) == _sorted(attr.attribute(clicks, visits, campaigns))


def test_chain_report_stream_equals_batch_report(spark, tmp_path):
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir("odd"))
    c_dir, v_dir = str(tmp_path / "clicks"), str(tmp_path / "visits")
    _land(clicks, c_dir, 3)
    _land(visits, v_dir, 3)
    report = stream_attr.run_chain_report_stream(
        spark, c_dir, v_dir, campaigns, str(tmp_path / "partials"), str(tmp_path / "ck")
    )
    assert _sorted(report) == _sorted(chain_stats(attr.attribute(clicks, visits, campaigns)))


def test_click_streams_count_and_deduplicate(spark, tmp_path):
    clicks, _, _ = read_attribution_inputs(spark, tables_dir("odd"))
    c_dir = str(tmp_path / "clicks")
    _land(clicks, c_dir, 3)
    counts = stream_events.run_hourly_click_counts(spark, c_dir, str(tmp_path / "counts"), str(tmp_path / "ck1"))
    hour = F.col("clickTs") - F.pmod("clickTs", F.lit(3600))
    expected = clicks.groupBy("campaignId", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("clicks"))
    assert _sorted(counts) == _sorted(expected)
    distinct = stream_events.run_click_dedup(spark, c_dir, str(tmp_path / "dedup"), str(tmp_path / "ck2"))
    assert _sorted(distinct) == _sorted(clicks.distinct())


def test_visit_ingest_routes_every_row_once(spark, tmp_path):
    _, visits, _ = read_attribution_inputs(spark, tables_dir("odd"))
    v_dir = str(tmp_path / "visits")
    _land(visits, v_dir, 3)
    table = stream_events.run_visit_ingest(spark, v_dir, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck"))
    assert _sorted(table) == _sorted(quality.validate_visits(visits).usable)


def test_feed_cleaning_stream_keeps_empty_strings_when_asked(spark, tmp_path):
    raw = read_campaign_perf(spark, tables_dir("odd"))
    feed = str(tmp_path / "feed")
    order = Window.orderBy(F.monotonically_increasing_id())
    numbered = raw.withColumn("piece", (F.row_number().over(order) - 1) % 2)
    for p in range(2):
        write_campaign_csv(numbered.where(F.col("piece") == p).drop("piece"), feed, mode="append")
    clean = stream_events.run_feed_cleaning(
        spark, feed, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck")
    )
    assert _sorted(clean) == _sorted(camp.split(raw).valid)


def test_click_streams_survive_a_restart(spark, tmp_path):
    clicks, _, _ = read_attribution_inputs(spark, tables_dir("odd"))
    c_dir = str(tmp_path / "clicks")
    counts_table, dedup_out = str(tmp_path / "counts"), str(tmp_path / "dedup")
    _land(clicks, c_dir, 4, 0, 2)
    stream_events.run_hourly_click_counts(spark, c_dir, counts_table, str(tmp_path / "ck1"))
    stream_events.run_click_dedup(spark, c_dir, dedup_out, str(tmp_path / "ck2"))
    _land(clicks, c_dir, 4, 2)
    counts = stream_events.run_hourly_click_counts(spark, c_dir, counts_table, str(tmp_path / "ck1"))
    distinct = stream_events.run_click_dedup(spark, c_dir, dedup_out, str(tmp_path / "ck2"))
    hour = F.col("clickTs") - F.pmod("clickTs", F.lit(3600))
    expected = clicks.groupBy("campaignId", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("clicks"))
    assert _sorted(counts) == _sorted(expected)
    assert _sorted(distinct) == _sorted(clicks.distinct())


def test_sessions_are_written_once_when_final_and_survive_restarts(spark, tmp_path):
    feed = read_click_feed(spark, tables_dir("sf0.001")).orderBy("receivedTs")
    landed, out, ck = str(tmp_path / "clicks"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(feed, landed, 6, 0, 4)
    first = _sorted(run_live_sessions(spark, landed, out, ck, 2))
    _land(feed, landed, 6, 4)
    then = _sorted(run_live_sessions(spark, landed, out, ck, 2))
    # What was final stays as it was.
    assert first and set(first) < set(then)
    ended = run_live_sessions(spark, landed, out, ck, 2, ended=True)
    on_time = feed.where("receivedTs - clickTs <= 1800")
    sessions = ended.where("outcome = 'session'").select("userId", "session_start", "session_end", "clicks", "campaigns")
    assert _sorted(sessions) == _sorted(click_sessions(on_time))
    assert sessions.agg(F.sum("clicks")).first()[0] + ended.where("outcome <> 'session'").count() == feed.count()


def test_a_replayed_batch_writes_its_sessions_again(spark, tmp_path):
    # Made-up clicks: the second batch extends one open session and closes both.
    rows = lambda *r: spark.createDataFrame(list(r), "userId string, campaignId string, clickTs long, receivedTs long")
    live = LiveSessions(spark, str(tmp_path))
    live.apply_batch(rows(("a", "1", 0, 0), ("a", "1", 5000, 5000), ("b", "1", 4000, 4001), ("b", "1", 100, 4000)), 0)
    assert _sorted(live.outputs().select("outcome", "userId", "session_end")) == [("late_click", "b", None), ("session", "a", 0)]
    second = rows(("a", "2", 6800, 6900), (None, "1", 20_000, 20_000))
    for _ in range(2):
        live.apply_batch(second, 1)
        assert _sorted(live.outputs().where("clicks IS NOT NULL").drop("campaignId", "clickTs", "receivedTs")) == [
            ("session", "a", 0, 0, 1, 1), ("session", "a", 5000, 6800, 2, 2), ("session", "b", 4000, 4000, 1, 1)
        ]
