"""Whole-row cases of the campaign feed: read by position, kept, filtered, quarantined or failing."""

import pytest
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators import campaigns as camp
from footfall.plans import jobs
from footfall.sources.campaign_feed import NULL_MARKER, read_campaign_csv, write_campaign_csv

HEADER = (
    "campaignId,company,campaignType,targetAudience,duration,channelUsed,conversionRate,acquisitionCost,roi,"
    "location,language,clicks,impressions,engagementScore,customerSegment,date"
)
# A made-up valid row; each case below changes one field.
BASE = {
    "campaignId": "1",
    "company": "Acme",
    "campaignType": "Email",
    "targetAudience": "Adults",
    "duration": "30 days",
    "channelUsed": "Search",
    "conversionRate": "0.05",
    "acquisitionCost": '"$1,250.50"',
    "roi": "2.5",
    "location": "Lyon",
    "language": "French",
    "clicks": "100",
    "impressions": "2000",
    "engagementScore": "7",
    "customerSegment": "Families",
    "date": "2021-01-05",
}
FIELDS = list(BASE)

KEPT = [
    {"conversionRate": "0"},
    {"conversionRate": "1"},
    {"clicks": "0"},
    {"impressions": "0"},
    {"roi": "-3.5"},
    {"duration": "-5 days"},
    {"acquisitionCost": "Infinity"},
    {"company": ""},
]
FILTERED = [
    ({"conversionRate": "-0.01"}, "conversion_rate"),
    ({"conversionRate": "1.01"}, "conversion_rate"),
    ({"conversionRate": "NaN"}, "conversion_rate"),
    ({"acquisitionCost": "$0.00"}, "cost"),
    ({"acquisitionCost": "-$5.00"}, "cost"),
    ({"acquisitionCost": "NaN"}, "cost"),
    ({"clicks": "-1"}, "clicks"),
    ({"impressions": "-1"}, "impressions"),
]
MALFORMED = [
    ({"clicks": ""}, "clicks"),
    ({"roi": "abc"}, "roi"),
    ({"acquisitionCost": ""}, "acquisitionCost"),
    ({"acquisitionCost": "€5"}, "acquisitionCost"),
    ({"duration": "30days"}, "duration"),
    ({"duration": "1.5 days"}, "duration"),
    ({"date": "2021-13-01"}, "date"),
    ({"date": "01/05/2021"}, "date"),
    ({"date": "2021-02-30x", "clicks": "-1"}, "date"),
    ({"clicks": "", "date": "2021-01"}, "clicks,date"),
]


def _csv(tmp_path, changes, header=HEADER, extra=""):
    row = dict(BASE, **changes)
    path = tmp_path / "feed.csv"
    path.write_text(header + "\n" + ",".join(row[f] for f in FIELDS) + extra + "\n")
    return str(path)


@pytest.mark.parametrize("changes", KEPT)
def test_kept_rows(spark, tmp_path, changes):
    result = camp.split(read_campaign_csv(spark, _csv(tmp_path, changes)))
    assert result.valid.count() == 1 and result.rejected.count() == 0 and result.quarantine.count() == 0


@pytest.mark.parametrize("changes,rule", FILTERED)
def test_filtered_rows_name_their_rule(spark, tmp_path, changes, rule):
    result = camp.split(read_campaign_csv(spark, _csv(tmp_path, changes)))
    assert [r["reason"] for r in result.rejected.collect()] == [rule]
    assert result.valid.count() == 0


@pytest.mark.parametrize("changes,fields", MALFORMED)
def test_malformed_rows_are_quarantined_or_fail_the_strict_job(spark, tmp_path, changes, fields):
    raw = read_campaign_csv(spark, _csv(tmp_path, changes))
    assert [r["reason"] for r in camp.split(raw).quarantine.collect()] == [fields]
    with pytest.raises(Exception, match="malformed campaign row"):
        camp.clean_strict(raw).count()


def test_header_names_are_ignored_and_extra_fields_dropped(spark, tmp_path):
    header = ",".join(f"col{i}" for i in range(16))
    rows = camp.clean_strict(read_campaign_csv(spark, _csv(tmp_path, {}, header=header, extra=",surplus"))).collect()
    assert len(rows) == 1
    assert rows[0]["acquisitionCostUsd"] == 1250.5 and rows[0]["durationDays"] == 30


def test_campaign_job_retries_then_fails_on_malformed_input(spark, tmp_path):
    with pytest.raises(Exception, match="malformed campaign row"):
        jobs.campaign_job(spark, _csv(tmp_path, {"date": "2021-01"}))


def test_campaign_job_cleans_a_valid_feed(spark, tmp_path, capsys):
    result = jobs.campaign_job(spark, _csv(tmp_path, {}))
    assert result.count() == 1
    assert "valid campaign rows: 1" in capsys.readouterr().out


def test_binding_fails_on_a_null_mandatory_field_only(spark, tmp_path):
    ok = camp.bind_required(read_campaign_csv(spark, _csv(tmp_path, {"company": ""})))
    assert ok.count() == 1
    bad = camp.bind_required(read_campaign_csv(spark, _csv(tmp_path, {"roi": ""})))
    with pytest.raises(Exception, match="lacks mandatory fields: roi"):
        bad.count()


def test_feed_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up texts that a careless CSV format would change.
    texts = ["", None, " padded ", 'say "hi", twice', "two\nlines", "carriage\rreturn", "both\r\nends", "caf\u00e9", "#1", "\\", 'a\\"b', "x" * 5000, "\0", "\0\0", " "]
    rows = [(i, t, t, t, t, t, float("nan"), t, 1.5, t, t, i, None, 3, t, t) for i, t in enumerate(texts)]
    feed = spark.createDataFrame(rows, schemas.CAMPAIGN_RAW)
    write_campaign_csv(feed, str(tmp_path / "feed"))
    back = sorted(read_campaign_csv(spark, str(tmp_path / "feed")).collect())
    assert [tuple(map(repr, r)) for r in back] == [tuple(map(repr, r)) for r in rows]


def test_a_text_that_would_read_as_null_is_refused(spark, tmp_path):
    row = (1, NULL_MARKER, "a", "b", "1 day", "c", 0.5, "$1", 1.5, "d", "e", 1, 1, 3, "f", "2025-01-01")
    with pytest.raises(Exception, match="marker for nulls"):
        write_campaign_csv(spark.createDataFrame([row], schemas.CAMPAIGN_RAW), str(tmp_path / "feed"))


def test_a_large_file_without_line_breaks_is_shared_by_tasks(spark, tmp_path):
    feed = spark.createDataFrame([tuple(BASE.values())] * 2000, ", ".join(f"{f} string" for f in FIELDS))
    write_campaign_csv(feed.withColumn("acquisitionCost", F.lit("$1,250.50")).coalesce(1), str(tmp_path / "feed"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        shared = jobs.campaign_job(spark, str(tmp_path / "feed"), multi_line=False)
        assert shared.rdd.getNumPartitions() > 2 and shared.count() == 2000
        assert jobs.campaign_job(spark, str(tmp_path / "feed")).rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
