from footfall.operators import quality


def test_chain_key_ignores_case_spaces_and_unicode_form(spark):
    # Made-up chain names: the same name composed, decomposed (NFD), upper-cased and padded.
    names = ["\u00c9picerie du Lac", "E\u0301picerie du Lac", "\u00c9PICERIE DU LAC ", " \u00e9picerie du lac", "Bazar", None]
    campaigns = spark.createDataFrame(
        [(f"c{i}", "n", name) for i, name in enumerate(names)], "campaignId string, campaignName string, chainName string"
    )
    rows = [tuple(r) for r in quality.chain_name_variants(campaigns).collect()]
    assert rows == [("épicerie du lac", 4, 4)]


def test_click_validation_reasons(spark):
    clicks = spark.createDataFrame(
        [("u1", "a", 1), (None, "a", 2), ("", "z", 3), ("u2", "z", 4), ("u3", None, 5), ("u1", "a", 1)],
        "userId string, campaignId string, clickTs bigint",
    )
    campaigns = spark.createDataFrame([("a", "A", "North")], "campaignId string, campaignName string, chainName string")
    checked = quality.validate_clicks(clicks, campaigns)
    assert sorted(map(tuple, checked.usable.collect())) == [("u1", "a", 1), ("u1", "a", 1)]
    reasons = sorted((r["clickTs"], r["reason"]) for r in checked.quarantine.collect())
    assert reasons == [(2, "null_user"), (3, "null_user"), (4, "unknown_campaign"), (5, "unknown_campaign")]
