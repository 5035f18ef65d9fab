import datetime

import pytest

from footfall.functions.parsing import parse_campaign_date, parse_cost_usd, parse_duration_days

COST = [
    ("$16,174.00", 16174.0),
    ("12,50", 1250.0),
    ("-$5.00", -5.0),
    (" $7 ", 7.0),
    ("1e3", 1000.0),
    ("12d", 12.0),
    ("+5", 5.0),
    ("Infinity", float("inf")),
    ("-Infinity", float("-inf")),
    ("€5", None),
    ("$", None),
    ("($5)", None),
    ("inf", None),
    ("nan", None),
    ("12.5 USD", None),
    ("5\u0085", None),
    ("", None),
    (None, None),
]

DURATION = [
    ("30 days", 30),
    ("30", 30),
    ("2 weeks", 2),
    ("-5 days", -5),
    ("+5 days", 5),
    ("7 Days", 7),
    (" 30 days", None),
    ("30days", None),
    ("1.5 days", None),
    ("30\t days", None),
    ("", None),
    ("99999999999 days", None),
    ("30\n", None),
    ("7\n days", None),
    (None, None),
]

DATES = [
    ("2021-01-05", datetime.date(2021, 1, 5)),
    ("2021-1-5", datetime.date(2021, 1, 5)),
    ("2021-02-30", datetime.date(2021, 3, 2)),
    ("2021-04-31", datetime.date(2021, 5, 1)),
    ("2024-02-30", datetime.date(2024, 3, 1)),
    ("2021-13-01", None),
    ("2021-01-32", None),
    ("2021", None),
    ("2021-01", None),
    ("2021-01-05 10:00:00", None),
    (" 2021-01-05", None),
    ("01/05/2021", None),
    ("2021-01-05\n", None),
    (None, None),
]


def _parse(spark, fn, cases):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", fn("t").alias("v")).collect()}
    return [(cases[i][0], got[i], cases[i][1]) for i in range(len(cases))]


@pytest.mark.parametrize("fn,cases", [(parse_cost_usd, COST), (parse_duration_days, DURATION), (parse_campaign_date, DATES)])
def test_parsers_follow_the_feed_rules(spark, fn, cases):
    for text, got, want in _parse(spark, fn, cases):
        assert got == want, f"{fn.__name__}({text!r}) = {got!r}, want {want!r}"


def test_nan_costs_parse_to_nan(spark):
    rows = spark.createDataFrame([("NaN",), ("+NaN",)], "t string").select(parse_cost_usd("t").alias("v")).collect()
    assert all(r["v"] != r["v"] for r in rows)
