"""Rerunnable writes, keyed upserts and incremental merges leave the table a full recompute would."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators import attribution as attr
from footfall.operators import campaigns as camp
from footfall.plans import tables
from footfall.sources.runs import add_run, read_runs
from footfall.sources.tables import read_attribution_inputs, read_campaign_perf
from tests.support import rows_of, tables_dir


def _sorted(df):
    return sorted(rows_of(df), key=str)


KEYED = StructType().add("k", "integer").add("p", "string")


def test_a_stopped_run_is_invisible_and_a_rerun_replaces_its_partitions(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = lambda *r: spark.createDataFrame(list(r), KEYED)
    assert read_runs(spark, table, KEYED, "p").collect() == []
    add_run(rows((1, "a"), (2, "b"), (5, None)), table, "p")
    with pytest.raises(Exception, match="lost"):
        failing = F.when(F.col("k") == 8, F.raise_error(F.lit("lost"))).otherwise(F.col("k")).cast("int")
        add_run(rows((7, "a"), (8, "a"), (9, "b")).select(failing.alias("k"), "p"), table, "p")
    assert _sorted(read_runs(spark, table, KEYED, "p")) == [(1, "a"), (2, "b"), (5, None)]
    # A rerun that produces only partition "a" replaces it and keeps the others.
    add_run(rows((3, "a"), (3, "a")), table, "p")
    add_run(rows(), table, "p")
    assert _sorted(read_runs(spark, table, KEYED, "p")) == [(2, "b"), (3, "a"), (3, "a"), (5, None)]
    assert _sorted(read_runs(spark, table, KEYED, "p", only=["a", "z"])) == [(3, "a"), (3, "a")]
    assert read_runs(spark, table, KEYED, "p", only=["z"]).collect() == []


def test_a_run_replaces_a_table_without_partitions_even_by_nothing(spark, tmp_path):
    whole, one = str(tmp_path / "w"), StructType().add("k", "integer")
    assert read_runs(spark, whole, one).collect() == []
    for rows in ([(1,), (1,)], [(2,)], []):
        add_run(spark.createDataFrame(rows, one), whole)
        assert _sorted(read_runs(spark, whole, one)) == rows


def test_campaign_tables_rerun_gives_the_same_tables(spark, tmp_path):
    path = tables_dir("odd")
    out = str(tmp_path / "campaigns")
    first = _sorted(tables.campaign_clean_write(spark, path, out))
    assert _sorted(tables.campaign_clean_write(spark, path, out)) == first
    expected = camp.split(read_campaign_perf(spark, path))
    assert first == _sorted(expected.valid)
    quarantine = read_runs(spark, f"{out}/quarantine", tables.QUARANTINED_CAMPAIGN)
    assert quarantine.count() == expected.quarantine.count()
    assert "reason" in quarantine.columns


def test_latest_upsert_keeps_one_latest_row_per_campaign_and_is_idempotent(spark, tmp_path):
    path = tables_dir("odd")
    table = str(tmp_path / "latest")
    valid = camp.split(read_campaign_perf(spark, path)).valid
    # Apply in two halves, then the whole input again.
    halves = valid.randomSplit([0.5, 0.5], seed=3)
    for part in halves:
        tables.upsert_latest(part, table)
    once = _sorted(tables.current_latest(spark, table).drop("bucket"))
    tables.upsert_latest(valid, table)
    assert _sorted(tables.current_latest(spark, table).drop("bucket")) == once
    with pytest.raises(ValueError, match="buckets"):
        tables.upsert_latest(valid, table, buckets=8)
    latest_dates = valid.groupBy("campaignId").agg(F.max("date").alias("date"))
    assert sorted((r[0], r[-1]) for r in once) == sorted(map(tuple, latest_dates.collect()))


def _batches(df, pieces):
    order = Window.orderBy(F.monotonically_increasing_id())
    numbered = df.withColumn("piece", (F.row_number().over(order) - 1) % pieces)
    return [numbered.where(F.col("piece") == i).drop("piece") for i in range(pieces)]


def test_incremental_merge_equals_full_recompute_and_reapplying_is_a_no_op(spark, tmp_path):
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir("odd"))
    batches = list(zip(range(4), _batches(clicks, 4), _batches(visits, 4)))
    base = str(tmp_path / "merge")
    merged = tables.merge_batches(spark, base, campaigns, batches[:2])
    merger = tables.IncrementalAttribution(spark, base, campaigns)
    assert merger.finished_batches() == [0, 1]
    # Re-apply batch 1 as after a stop, then the rest.
    merger.apply_batch(1, batches[1][1], batches[1][2])
    merged = tables.merge_batches(spark, base, campaigns, batches)
    assert _sorted(merged) == _sorted(attr.attribute(clicks, visits, campaigns))


def test_a_batch_reads_only_the_event_days_it_can_affect(spark, tmp_path):
    day = 86400
    campaigns = spark.createDataFrame([("c", "name", "chain")], "campaignId string, campaignName string, chainName string")
    clicks = lambda *times: spark.createDataFrame([("u", "c", t) for t in times], "userId string, campaignId string, clickTs long")
    visits = lambda *times: spark.createDataFrame([("u", "s", t) for t in times], "userId string, storeId string, visitTs long")
    merger = tables.IncrementalAttribution(spark, str(tmp_path / "merge"), campaigns)
    merger.apply_batch(0, clicks(*[d * day for d in range(30)]), visits())
    merger.apply_batch(1, clicks(), visits(20 * day))
    assert merger.batch_pairs(1).count() == 4
    read = merger.clicks.before(2, {day - k for day in merger.visits.days(visits(20 * day)) for k in range(4)})
    assert read.count() == 4
    # Folders of other days are not even listed.
    assert {file.split("/day=")[1].split("/")[0] for file in read.inputFiles()} == {"17", "18", "19", "20"}
    # A click that comes long after its visit still finds it.
    merger.apply_batch(2, clicks(20 * day - 5), visits())
    assert merger.batch_pairs(2).count() == 1
