"""Shuffles and memory of a job grow no faster than the logs it reads."""

import contextlib
import io
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.types import StructType

from footfall.operators import audience, journeys, pair_counts, patterns
from footfall.operators.attribution import attribution_candidates
from footfall.plans import  nightly, tables
from footfall.plans.tables import ReceivedEvents
from footfall.sources.runs import add_run, read_runs

CLICK = StructType().add("userId", "string").add("campaignId", "string").add("clickTs", "long")


@pytest.fixture
def logs(spark, tmp_path):
    """A folder with made-up clicks, visits and campaigns, and the three tables."""
    tables = {
        "ad_clicks": spark.createDataFrame([("a", "p", 90_000), ("a", "q", 95_000), ("b", "p", 1_000_000)], CLICK),
        "store_visits": spark.createDataFrame([("a", "s", 96_000), ("b", "s", 2_000_000)], "userId string, storeId string, visitTs long"),
        "campaign_ref": spark.createDataFrame([("p", "n", "P"), ("q", "n", "Q")], "campaignId string, campaignName string, chainName string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path), *[spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in tables]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_journeys_read_every_log_once(logs):
    assert _plan(journeys.conversion_paths(*logs[1:])).count("FileScan") == 3


def _sorted_first_by(df) -> set[str]:
    return set(re.findall(r"Sort \[(\w+)#", _plan(df)))


def test_joins_within_a_window_sort_by_a_number_first(logs):
    assert _sorted_first_by(attribution_candidates(*logs[1:3])) == {"__hash", "__right_hash"}


def test_journeys_sort_by_a_number_first(logs):
    assert _sorted_first_by(journeys.touches(*logs[1:])) == {"hash"}


def test_a_batch_joins_its_rows_once(spark, logs, tmp_path, monkeypatch):
    joins = []
    write = tables.add_run
    monkeypatch.setattr(tables, "add_run", lambda rows, path, *parts: joins.append(_plan(rows).count("SortMergeJoin")) or write(rows, path, *parts))
    merger = tables.IncrementalAttribution(spark, f"{tmp_path}/merged", logs[3])
    merger.apply_batch(0, logs[1], logs[2])
    merger.apply_batch(1, logs[1], logs[2])
    assert joins == [0, 0, 1] * 2 and merger.table().count() == 8


@pytest.fixture
def no_automatic_broadcast(spark):
    """Plans as for tables too large for Spark to broadcast by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_of_one_partition_do_not_meet_in_one_task(spark, tmp_path, no_automatic_broadcast):
    schema = StructType().add("v", "long").add("batch_id", "long")
    add_run(spark.createDataFrame([(1, 0), (2, 1)], schema), f"{tmp_path}/t", "batch_id")
    rows = read_runs(spark, f"{tmp_path}/t", schema, "batch_id")
    assert "SortMergeJoin" not in _plan(rows) and rows.count() == 2


def test_rows_written_once_are_read_without_a_join(spark, tmp_path):
    schema = StructType().add("v", "long").add("batch_id", "long")
    for v in (1, 2):
        add_run(spark.createDataFrame([(v, v)], schema), f"{tmp_path}/t", "batch_id")
    rows = read_runs(spark, f"{tmp_path}/t", schema, "batch_id")
    assert "Join" not in _plan(rows) and rows.count() == 2
    add_run(spark.createDataFrame([(3, 2)], schema), f"{tmp_path}/t", "batch_id")
    assert sorted(map(tuple, read_runs(spark, f"{tmp_path}/t", schema, "batch_id").collect())) == [(1, 1), (3, 2)]


def test_nights_made_up_for_together_share_one_join(spark, logs, tmp_path, monkeypatch):
    joined, join = [], nightly.interval_join
    monkeypatch.setattr(nightly, "interval_join", lambda *sides, **options: joined.append(1) or join(*sides, **options))
    # The second click comes a night late and the visit two.
    clicks = logs[1].selectExpr("*", "clickTs + if(campaignId = 'q', 86400, 0) receivedTs")
    visits = logs[2].selectExpr("*", "visitTs + 172800 receivedTs")
    report = nightly.run_nights(clicks, visits, logs[3], f"{tmp_path}/nights")
    assert sorted((str(r["run_date"]), r["chainName"], r["new_pairs"]) for r in report.collect()) == [
        ("1970-01-04", "P", 1), ("1970-01-04", "Q", 1)
    ]
    assert len(joined) == 1


def test_matched_lift_compares_users_from_counts_alone(logs):
    assert "FileScan" not in _plan(audience.matched_lift(*logs[1:]))


def test_journey_steps_read_every_log_once(logs):
    assert _plan(journeys.journey_steps(journeys.touches(*logs[1:]))).count("FileScan") == 3


def test_stored_events_are_read_without_a_shuffle_of_their_rows(spark, tmp_path, no_automatic_broadcast):
    stored = ReceivedEvents(spark, f"{tmp_path}/clicks", CLICK, "clickTs")
    stored.add(0, spark.createDataFrame([("a", "p", 1), (None, None, 90_000)], CLICK))
    assert "SortMergeJoin" not in _plan(stored.rows()) and stored.rows().count() == 2


def test_profiles_deal_the_logs_out_nine_times_at_most(logs):
    assert _plan(audience.user_profiles(*logs[1:])).count("Exchange hashpartitioning") <= 9


def _before_first_shuffle(df) -> str:
    """The steps that run in the tasks reading the first log, whose memory grows with its files."""
    return _plan(df).split("Exchange")[-1]


def test_pairs_are_counted_after_the_shuffle(logs):
    clicks, visits = logs[1:3]
    below = pair_counts._pairs_below(clicks, visits, {"x": 0})
    assert "HashAggregate" not in _before_first_shuffle(below)


def test_longer_logs_of_baskets_get_more_search_trees(logs, spark, monkeypatch):
    asked = []
    monkeypatch.setattr(patterns, "BASKETS_PER_TREE", 10, raising=False)
    monkeypatch.setattr(patterns, "FPGrowth", lambda **options: asked.append(options) or FPGrowth(**options))
    visits = spark.range(400).selectExpr("string(id % 200) userId", "string(id div 200) storeId", "id visitTs")
    assert [(r["stores"], r["baskets"]) for r in patterns.stores_together(visits).collect()] == [(["0", "1"], 200)]
    assert asked[0]["numPartitions"] == 20
