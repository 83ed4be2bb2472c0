"""What shoppers do over a visit and over the month: carts, returns, value and brand momentum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.plans.rankings import purchased_known
from shoplens.schema import CART, PURCHASE, VIEW

REMOVE = "remove_from_cart"
VISIT = ["user_id", "user_session"]
SCORES = 5
# Value ranges that the buyers are cut into to find exact score limits.
RANGES = 200


def _week(time: str = "event_time"):
    """The Monday of the ISO week."""
    return F.date_trunc("week", time).cast("date")


def brand_weekly_share(enriched: DataFrame) -> DataFrame:
    """Per category, brand and ISO week with purchases: the brand's percent of the category's purchases."""
    sold = (
        purchased_known(enriched)
        .groupBy("category", "brand", _week().alias("week_start"))
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    week = Window.partitionBy("category", "week_start")
    return sold.withColumn("category_purchases", F.sum("purchases").over(week)).withColumn(
        "share_percent", F.lit(100.0) * F.col("purchases") / F.col("category_purchases")
    )


def session_funnel_by_entry_category(enriched: DataFrame) -> DataFrame:
    """Per category of a visit's first view: visits, and those that cart and that purchase.

    Views at the same time count as the smallest category. Visits without a view are left out.
    """
    is_a = lambda kind: F.coalesce(F.max(F.col("event_type") == kind), F.lit(False))
    view = F.when(F.col("event_type") == VIEW, F.struct("event_time", "category"))
    visits = (
        enriched.filter(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(F.min(view).alias("entry"), is_a(CART).alias("cart"), is_a(PURCHASE).alias("purchase"))
        .filter(F.col("entry").isNotNull())
    )
    counts = visits.groupBy(F.col("entry.category").alias("category")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if("cart").alias("cart_visits"),
        F.count_if("purchase").alias("purchase_visits"),
    )
    percent = lambda part: F.lit(100.0) * F.col(part) / F.col("visits")
    return counts.withColumns({"cart_percent": percent("cart_visits"), "purchase_percent": percent("purchase_visits")})


def open_carts(events: DataFrame) -> DataFrame:
    """Products in a shopper's cart at the end of the log: neither bought nor removed since.

    Visits do not matter. A purchase or removal at the moment of the last cart row closes it.
    """
    moments = (
        events.filter(F.col("event_type").isin(CART, PURCHASE, REMOVE))
        .groupBy("user_id", "product_id", "event_time")
        .agg(F.max(F.col("event_type") != CART).alias("closed"), F.min("price").alias("price"))
    )
    last = moments.groupBy("user_id", "product_id").agg(F.max(F.struct("event_time", "closed", "price")).alias("last"))
    return last.filter(~F.col("last.closed")).select(
        "user_id", "product_id", F.col("last.event_time").alias("last_cart_time"), F.col("last.price").alias("price")
    )


def weekly_visitor_retention(clean: DataFrame) -> DataFrame:
    """Per week in which shoppers were first seen and week since: how many were active again."""
    active = clean.filter(F.col("user_id").isNotNull()).select("user_id", _week().alias("week")).distinct()
    # A user has one row per active week here, so the window stays small for every user.
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = cohorts.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    # Everyone is active in their first week, which is therefore the largest.
    counts = counts.withColumn("cohort_users", F.max("users").over(Window.partitionBy("cohort_week")))
    return counts.withColumn("retained_percent", F.lit(100.0) * F.col("users") / F.col("cohort_users"))


def _same(*keys: str):
    return F.expr(" AND ".join(f"l.{k} <=> r.{k}" for k in keys))


def views_before_carts(rows: DataFrame) -> DataFrame:
    """Per visit and time of a cart row: ``views_before``, the visit's views before that time.

    Views are counted by hour first and put in order only within an hour, so a very long
    visit is spread over tasks. Rows are shuffled once, to the task of their visit and hour;
    from there on only counts per hour and the times of cart rows travel.
    """
    placed = (
        rows.filter(F.col("event_type").isin(CART, VIEW))
        .select(*VISIT, F.date_trunc("hour", "event_time").alias("hour"), "event_time", (F.col("event_type") == VIEW).alias("view"))
        .repartition(*VISIT, "hour")
    )
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    # Of rows at the same time, carts come first: views at their time are not before them.
    inside = Window.partitionBy(*VISIT, "hour").orderBy("event_time", "view")
    whole = inside.rowsBetween(first, last)
    hours = placed.select(
        *VISIT, "hour",
        F.row_number().over(inside).alias("row"), F.count_if("view").over(whole).alias("views"), F.min("view").over(whole).alias("no_cart"),
    ).filter("row = 1")
    earlier = Window.partitionBy(*VISIT).orderBy("hour").rowsBetween(first, -1)
    hours = hours.withColumn("hours_before", F.sum("views").over(earlier)).filter(~F.col("no_cart"))
    carts = placed.select(
        *VISIT, "hour", "event_time", "view",
        F.count_if("view").over(inside.rowsBetween(first, -1)).alias("inside"), (F.row_number().over(inside) == F.rank().over(inside)).alias("once"),
    ).filter(~F.col("view") & F.col("once"))
    before = F.col("inside") + F.coalesce("hours_before", F.lit(0))
    seen = carts.alias("l").join(hours.alias("r"), _same(*VISIT, "hour"))
    return seen.select("l.user_id", "l.user_session", "l.event_time", before.alias("views_before"))


def cart_outcomes(enriched: DataFrame) -> DataFrame:
    """One row per product carted in a visit: what was known then, and whether it was bought later."""
    product = [*VISIT, "product_id"]
    rows = enriched.filter(F.col("user_session").isNotNull())
    is_cart, is_purchase = F.col("event_type") == CART, F.col("event_type") == PURCHASE
    smallest = [F.min(F.when(is_cart, F.col(c))).alias(c) for c in ("price", "brand", "category", "product")]
    moments = (
        rows.filter(is_cart | is_purchase)
        .groupBy(*product, "event_time")
        .agg(F.max(is_cart).alias("carted"), F.max(is_purchase).alias("sold"), *smallest)
    )
    first = F.min(F.when(F.col("carted"), F.struct("event_time", "price", "brand", "category", "product")))
    carts = (
        moments.groupBy(*product)
        .agg(first.alias("cart"), F.max(F.when(F.col("sold"), F.col("event_time"))).alias("last_sale"))
        .filter(F.col("cart").isNotNull())
    )
    carts = carts.select(*product, "cart.*", "last_sale")
    return carts.alias("l").join(views_before_carts(rows).alias("r"), _same(*VISIT, "event_time")).select(
        *[f"l.{c}" for c in product],
        F.col("l.event_time").alias("cart_time"),
        "price", "brand", "category", "product", "views_before",
        F.coalesce(F.col("last_sale") >= F.col("l.event_time"), F.lit(False)).cast("int").alias("bought"),
    )


def buyers(events: DataFrame) -> DataFrame:
    """Per buyer: last purchase, purchases and spend."""
    return events.filter(F.col("event_type") == PURCHASE).groupBy("user_id").agg(
        F.max("event_time").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"),
        F.round(F.sum("price"), 2).alias("spend"),
    )


def score_limits(rows: DataFrame, value: str, scores: int = SCORES) -> list:
    """The values that must be exceeded for scores 2, 3 and so on: exact order statistics.

    Estimated quantiles cut the values into ranges; rows are counted per range, and only
    inside the range are values put in order, so no task sees them all.
    """
    number = F.unix_micros(value) if rows.schema[value].dataType.typeName() == "timestamp" else F.col(value)
    counts = rows.filter(F.col(value).isNotNull()).groupBy(number.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    cuts = counts.agg(F.percentile_approx("v", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)).first()[0] or []
    edges = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else F.array(F.lit(0))
    counts = counts.withColumn("range", F.size(F.filter(edges, lambda c: c < F.col("v"))))
    before, total = {}, 0
    for part, n in sorted(counts.groupBy("range").agg(F.sum("n")).collect()):
        before[part] = total
        total += n
    places = [-(-k * total // scores) for k in range(1, scores)]
    holding = {max((r for r in before if before[r] < p), default=0) for p in places}
    order = Window.partitionBy("range").orderBy("v")
    near = counts.filter(F.col("range").isin(*holding)).withColumn("upto", F.sum("n").over(order))
    start = F.create_map(*[F.lit(x) for r in holding for x in (r, before.get(r, 0))])
    near = near.withColumn("upto", F.col("upto") + start[F.col("range")])
    firsts = near.agg(*[F.min(F.when(F.col("upto") >= p, F.col("v"))).alias(f"p{p}_{i}") for i, p in enumerate(places)]).first()
    return list(firsts)


def buyer_value_scores(bought: DataFrame, scores: int = SCORES) -> DataFrame:
    """Score :func:`buyers` from 1 to ``scores`` by how recently, how often and for how much they bought.

    A score is 1 plus the whole part of ``scores`` times the share of buyers with a lower
    value. ``bought`` is read several times and should be a stored table.
    """

    def score(value: str):
        number = F.unix_micros(value) if value == "last_purchase" else F.col(value)
        above = [F.when(number > F.lit(limit), 1).otherwise(0) for limit in score_limits(bought, value, scores)]
        return sum(above, F.lit(1)).cast("int")

    return bought.withColumns(
        {"recency_score": score("last_purchase"), "frequency_score": score("purchases"), "spend_score": score("spend")}
    )
