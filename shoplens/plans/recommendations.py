"""Suggest products for a visit from what past visits looked at next.

Past visits give each product's followers: what was viewed within the next few steps, and how
often. A visit's own views then vote for their followers, later views with more weight, and
the most viewed products fill up what is left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.schema import VIEW

STEPS = 4  # views after a view that count as following it
FOLLOWERS = 50  # kept per product
POPULAR = 10
BACK_OFF = 20.0  # imagined views that went elsewhere: rarely seen products vote carefully


def visit_views(events: DataFrame) -> DataFrame:
    """Views by visit, with the time each visit began."""
    views = events.filter((F.col("event_type") == VIEW) & F.col("user_session").isNotNull())
    visit = Window.partitionBy("user_session")
    # All steps go by visit, so the log is shuffled once.
    views = views.select("user_session", "event_time", "product_id").repartition("user_session").distinct()
    return views.withColumns({"begun": F.min("event_time").over(visit), "ended": F.max("event_time").over(visit)})


def followers(learned: DataFrame) -> DataFrame:
    """(product_id, next_id, share): the products most often viewed soon after each product."""
    path = Window.partitionBy("user_session").orderBy("event_time", "product_id")
    ahead = F.array(*[F.struct(F.lead("product_id", k).over(path).alias("next_id"), F.lit(1.0 / k).alias("weight")) for k in range(1, STEPS + 1)])
    pairs = learned.select("product_id", ahead.alias("ahead")).select("product_id", F.inline("ahead")).filter("next_id IS NOT NULL")
    counts = pairs.groupBy("product_id", "next_id").agg(F.sum("weight").alias("weight"))
    totals = learned.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    best = Window.partitionBy("product_id").orderBy(F.desc("weight"), "next_id")
    kept = counts.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= FOLLOWERS)
    return kept.join(totals, "product_id").select("product_id", "next_id", (F.col("weight") / (F.col("views") + BACK_OFF)).alias("share"))


def popular(learned: DataFrame) -> list[int]:
    """The most viewed products, best first."""
    counts = learned.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return [r.product_id for r in counts.orderBy(F.desc("n"), "product_id").limit(POPULAR).collect()]


def suggest(views: DataFrame, known: DataFrame, filling: list[int], top: int = 10) -> DataFrame:
    """(user_session, rank, product_id): ``top`` products for every visit among ``views``."""
    back = Window.partitionBy("user_session").orderBy(F.desc("event_time"), "product_id")
    recent = views.select("user_session", "product_id", (1.0 / F.row_number().over(back)).alias("weight"))
    recent = recent.groupBy("user_session", "product_id").agg(F.sum("weight").alias("weight"))
    # A product's followers travel to the visit as one row, and become votes only there.
    lists = known.groupBy("product_id").agg(F.collect_list(F.struct("next_id", "share")).alias("next"))
    lists = lists.select("product_id", F.col("next.next_id").alias("ids"), F.col("next.share").alias("shares"))
    ballots = recent.join(lists, "product_id").select("user_session", "weight", "ids", "shares")
    if filling:
        # Far below any vote, in order of their views.
        ids = F.array(*[F.lit(p).cast("bigint") for p in filling]).alias("ids")
        shares = F.array(*[F.lit(1e-9 / (i + 1)) for i in range(len(filling))]).alias("shares")
        ballots = ballots.unionByName(views.select("user_session").distinct().select("user_session", F.lit(1.0).alias("weight"), ids, shares))
    votes = ballots.repartition("user_session").select("user_session", "weight", F.inline(F.arrays_zip("ids", "shares")))
    votes = votes.select("user_session", F.col("ids").alias("product_id"), (F.col("weight") * F.col("shares")).alias("vote"))
    best = Window.partitionBy("user_session").orderBy(F.desc("vote"), "product_id")
    summed = votes.groupBy("user_session", "product_id").agg(F.sum("vote").alias("vote"))
    return summed.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select("user_session", "rank", "product_id")


def judged_views(views: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Of visits begun at the cutoff or later with views at two times or more: the views before the last time, and those at it."""
    later = views.filter((F.col("begun") >= F.to_timestamp(F.lit(f"{cutoff:%Y-%m-%d %H:%M:%S}"))) & (F.col("begun") < F.col("ended")))
    last = F.col("event_time") == F.col("ended")
    return later.filter(~last), later.filter(last)
