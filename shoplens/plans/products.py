"""Products over the whole log: a catalogue, pairs bought together, and moves between categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.schema import PURCHASE, VIEW

# Products of one basket that are paired in one task. A larger basket is cut into blocks, and
# every two blocks meet in a task of their own.
BASKET_BLOCK = 256


def baskets(events: DataFrame) -> DataFrame:
    """Each product bought in a visit, once."""
    bought = events.filter((F.col("event_type") == PURCHASE) & F.col("user_session").isNotNull())
    return bought.select("user_session", "product_id").distinct()


def products_bought_together(baskets: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every pair of products bought in one visit, how often, and how much oftener than by chance.

    ``baskets`` is read several times and should be a stored table.
    """
    sessions = baskets.select("user_session").distinct().count()
    blocks = baskets.groupBy("user_session").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")).filter("blocks > 1")
    own = F.when(F.col("blocks").isNull(), 0).otherwise(F.pmod(F.xxhash64("product_id"), F.col("blocks"))).cast("int")
    cut = baskets.join(blocks, "user_session", "left").select("user_session", "product_id", own.alias("own"), F.coalesce("blocks", F.lit(1)).alias("blocks"))
    met = cut.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("other"))
    place = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    left = met.filter("own <= other").select("user_session", *place, F.col("product_id").alias("a"))
    right = met.filter("own >= other").select("user_session", *place, F.col("product_id").alias("b"))
    # Inside one block each pair comes in both orders; between two blocks it comes once.
    pairs = left.join(right, ["user_session", "low", "high"]).filter("a < b OR (low < high AND a != b)")
    counts = pairs.groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b")).agg(F.count(F.lit(1)).alias("sessions_together"))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    both = counts
    for side in ("a", "b"):
        both = both.join(sold.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"sessions_{side}")), f"product_{side}")
    lift = F.col("sessions_together") * F.lit(float(sessions)) / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    return both.select("product_a", "product_b", "sessions_together", "sessions_a", "sessions_b", lift.alias("lift"))


def product_catalogue(events: DataFrame) -> DataFrame:
    """Per product its commonest category id, category code and brand, list price and selling period.

    The list price is that of the latest view with a price: repeated carts may show a lowered one.
    """
    seen = F.when((F.col("event_type") == VIEW) & (F.col("price") > 0), F.struct("event_time", "price"))
    forms = events.groupBy("product_id", "category_id", "category_code", "brand").agg(
        F.count(F.lit(1)).alias("n"), F.max(seen).alias("priced"), F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    fields = ["category_id", "category_code", "brand"]
    # One row per field and form, so that equal values of different forms can be summed.
    one = lambda field: F.struct(F.lit(field).alias("field"), *[F.when(F.lit(c == field), F.col(c)).alias(c) for c in fields])
    values = forms.select("product_id", "n", "priced", "first", "last", F.inline(F.array(*[one(f) for f in fields])))
    summed = values.groupBy("product_id", "field", *fields).agg(
        F.sum("n").alias("n"), F.max("priced").alias("priced"), F.min("first").alias("first"), F.max("last").alias("last")
    )

    def commonest(field: str) -> Column:
        return F.min(F.when(F.col(field).isNotNull(), F.struct(-F.col("n"), F.col(field).alias("value"))))["value"].alias(field)

    return summed.groupBy("product_id").agg(
        *[commonest(f) for f in fields], F.max("priced")["price"].alias("list_price"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )


def category_transitions(enriched: DataFrame) -> DataFrame:
    """Which category the views of a visit turn to next, and the share of all moves from a category."""
    views = enriched.filter((F.col("event_type") == VIEW) & F.col("user_session").isNotNull())
    path = Window.partitionBy("user_session").orderBy("event_time", "category")
    steps = views.select("user_session", "event_time", "category").distinct().withColumn("from_category", F.lag("category").over(path))
    moves = steps.filter("from_category != category").groupBy("from_category", F.col("category").alias("to_category")).agg(F.count(F.lit(1)).alias("moves"))
    leaving = moves.groupBy("from_category").agg(F.sum("moves").alias("all_moves"))
    return moves.join(leaving, "from_category").select("from_category", "to_category", "moves", (F.col("moves") / F.col("all_moves")).alias("share"))
