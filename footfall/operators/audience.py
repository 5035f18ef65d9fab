"""Users: one profile each, and whether those who click a chain's ads visit more than others like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import floor_div, utc_date
from footfall.operators.attribution import DEFAULT_WINDOW_HOURS, window_seconds
from footfall.operators.nearest import with_nearest_before
from footfall.session import checkpointed


def user_profiles(clicks: DataFrame, visits: DataFrame, campaigns: DataFrame, max_hours: float = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Activity, visits that followed an ad, favourite store and favourite chain of every known user.

    Repeated rows count once. Everything is summed per user and store, or user and
    chain, before it meets in one row per user.
    """
    clicks, visits = (df.where(F.col("userId").isNotNull()) for df in (clicks, visits))
    led = with_nearest_before(
        visits.distinct(), clicks, key="userId", probe_time=F.col("visitTs"), target_time=F.col("clickTs"), within=window_seconds(max_hours)
    )
    one, none = F.count(F.lit(1)), F.lit(0).cast("long")
    span = lambda ts: (F.min(ts).alias("first"), F.max(ts).alias("last"))
    stores = led.groupBy("userId", "storeId").agg(one.alias("visits"), F.count("nearest").alias("led"), *span("visitTs"))
    # The favourite has most rows; the smaller negated count comes first, then the smaller name.
    favourite = lambda count, name: F.when(F.col(name).isNotNull(), F.struct((-F.col(count)).alias("n"), F.col(name).alias("name")))
    per_store = stores.select("userId", "first", "last", none.alias("clicks"), "visits", "led", favourite("visits", "storeId").alias("store"))
    # Dealt out by user and campaign, repeated rows are found and the others counted without another shuffle.
    per_campaign = clicks.repartition("userId", "campaignId").distinct().groupBy("userId", "campaignId").agg(one.alias("clicks"), *span("clickTs"))
    per_click = per_campaign.select("userId", "first", "last", "clicks", none.alias("visits"), none.alias("led"))
    names = campaigns.where(F.col("chainName").isNotNull()).select("campaignId", "chainName").distinct()
    chains = per_campaign.join(names, "campaignId").groupBy("userId", "chainName").agg(F.sum("clicks").alias("n"))
    per_chain = chains.select("userId", none.alias("clicks"), none.alias("visits"), none.alias("led"), favourite("n", "chainName").alias("chain"))
    rows = per_store.unionByName(per_click, allowMissingColumns=True).unionByName(per_chain, allowMissingColumns=True)
    return rows.groupBy("userId").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.sum("clicks").alias("clicks"),
        F.sum("visits").alias("visits"),
        F.sum("led").alias("ad_led_visits"),
        F.min("store")["name"].alias("top_store"),
        F.min("chain")["name"].alias("top_chain"),
    )


def matched_lift(clicks: DataFrame, visits: DataFrame, campaigns: DataFrame, before: int = 7, after: int = 3) -> DataFrame:
    """Per chain, how often users visit within ``after`` days of a click, against users as active before who did not click.

    Users are alike on a day if they had equally many days with visits, and with
    clicks of any kind, in the ``before`` days before it. A user's active days are
    the bits of a number per span of days, with those just before and after the span,
    so every day of the span is judged from one row. ``before`` and ``after`` must
    leave room for the span: up to 62 days together. Both groups are counted per day
    and activity; users without any row in a span are the rest of all users.
    """
    span = 63 - before - after
    if min(before, after) < 0 or span < 1:
        raise ValueError("before and after must be 0 or more, and at most 62 days together")
    day = lambda ts: F.unix_date(utc_date(ts))
    first, last = visits.agg(F.min(day("visitTs")), F.max(day("visitTs"))).first()
    chains = campaigns.select("campaignId", F.struct("chainName").alias("chain")).distinct()
    clicked = clicks.join(chains, "campaignId", "left").select("userId", day("clickTs").alias("day"), "chain", F.lit(True).alias("click"))
    visited = visits.select("userId", day("visitTs").alias("day"), F.lit(None).cast(chains.schema["chain"].dataType).alias("chain"), F.lit(False).alias("click"))
    events = clicked.unionByName(visited).where(F.col("userId").isNotNull())
    users = events.select("userId").distinct().count()

    reached = F.explode(F.sequence(floor_div(F.col("day") - after, span), floor_div(F.col("day") + before, span)))
    place = (F.col("day") - F.col("span") * span + before).cast("int")
    days = lambda kind, name: F.coalesce(F.bit_or(F.when(kind, F.call_function("shiftleft", F.lit(1).cast("long"), place))), F.lit(0).cast("long")).alias(name)
    active = events.withColumn("span", reached).groupBy("userId", "span", "chain").agg(days(F.col("click"), "clicked"), days(~F.col("click"), "visited"))
    user = Window.partitionBy("userId", "span")
    rows = active.select(
        "span",
        "chain",
        F.col("clicked").alias("touched"),
        F.bit_or("clicked").over(user).alias("clicked"),
        F.bit_or("visited").over(user).alias("visited"),
        (F.row_number().over(user.orderBy("chain")) == 1).alias("once"),
    )
    # Each row stands for the touches of one chain; one row per user and span also for the user, on every day.
    start = F.col("span") * span
    judged = F.sequence(F.greatest(start, F.lit(first) + before), F.least(start + span - 1, F.lit(last) - after))
    judged = F.when(F.greatest(start, F.lit(first) + before) <= F.least(start + span - 1, F.lit(last) - after), judged)
    bits = lambda name, low, many: F.bit_count(F.col(name).bitwiseAND(F.call_function("shiftleft", F.lit((1 << many) - 1).cast("long"), (F.col("day") - start + low).cast("int"))))
    roles = F.array_compact(F.array(F.when(F.col("chain").isNotNull(), True), F.when(F.col("once"), False)))
    per_day = rows.withColumn("is_case", F.explode(roles)).withColumn("day", F.explode(judged)).where(~F.col("is_case") | (bits("touched", before, 1) > 0))
    alike = ["day", "visits", "clicks"]
    counts = per_day.groupBy(
        F.when(F.col("is_case"), F.col("chain")).alias("chain"),
        F.col("day").cast("int").alias("day"),
        bits("visited", 0, before).cast("long").alias("visits"),
        bits("clicked", 0, before).cast("long").alias("clicks"),
    ).agg(F.count(F.lit(1)).alias("users"), F.sum((bits("visited", before + 1, after) > 0).cast("long")).alias("outcomes"))
    # At most one row per chain, day and activity.
    counts = checkpointed(counts)
    seen, of_chains = counts.where("chain IS NULL").drop("chain"), counts.where("chain IS NOT NULL")
    all_days = visits.sparkSession.range(first + before, last - after + 1).select(F.col("id").cast("int").alias("day")) if first is not None else seen.select("day").limit(0)
    idle = all_days.join(seen.groupBy("day").agg(F.sum("users").alias("active")), "day", "left")
    none = F.lit(0).cast("long")
    idle = idle.select("day", none.alias("visits"), none.alias("clicks"), (users - F.coalesce("active", none)).alias("users"), none.alias("outcomes"))
    everyone = seen.unionByName(idle).groupBy(*alike).agg(F.sum("users").alias("users"), F.sum("outcomes").alias("outcomes"))
    cases = of_chains.select("chain.chainName", *alike, F.col("users").alias("cases"), F.col("outcomes").alias("came"))
    matched = cases.join(everyone, alike).where(F.col("users") > F.col("cases"))
    expected = F.col("cases") * (F.col("outcomes") - F.col("came")) / (F.col("users") - F.col("cases"))
    sums = matched.groupBy("chainName").agg(F.sum("cases").alias("cases"), F.sum("came").alias("came"), F.sum(expected).alias("expected"))
    shares = sums.select("chainName", "cases", (F.col("came") / F.col("cases")).alias("visited_share"), (F.col("expected") / F.col("cases")).alias("expected_share"))
    return shares.withColumn("lift", F.when(F.col("expected_share") > 0, F.col("visited_share") / F.col("expected_share")))
