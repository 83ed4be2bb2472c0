"""Jobs on delivered CSV exports: report on them, score their shoppers, merge them into the log.

Exports come as rows of ``event_lines``, or as the CSV files of a folder named by the
parameter ``uploads``. Lines are parsed by the rules of :mod:`shoplens.sources.event_lines`;
those that fail are kept beside the good rows and their number is logged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.jobs.common import events, table
from shoplens.jobs.models import saved_model
from shoplens.jobs.streams import EVENT_LINES_CLASSIFIED_CTE
from shoplens.ml import features as feats
from shoplens.ml import model as mdl
from shoplens.plans import metrics, rankings, report
from shoplens.plans.prepare import clean_events, enriched_events
from shoplens.schema import CART, EVENT_COLUMNS, EVENT_SCHEMA, PURCHASE
from shoplens.session import kept_dir, run_dir, shared_dir, use_utc
from shoplens.sinks.day_table import DAY, add_missing, read_days
from shoplens.sources.event_lines import LINE_COLUMNS, TYPED_COLUMNS, classify_lines, distinct_lines, read_numbered_lines

log = logging.getLogger(__name__)


def parsed_lines(spark: SparkSession, base_dir: str, uploads: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the good lines and the lines that fail to parse, each line parsed once."""
    use_utc(spark)
    lines = read_numbered_lines(spark, uploads) if uploads else table(spark, base_dir, "event_lines")
    rows = classify_lines(distinct_lines(lines))
    path = run_dir(spark, "parsed_lines")
    rows.withColumn("line", F.when(~F.col("_good"), F.col("line"))).select(*TYPED_COLUMNS, "line", "_good").write.partitionBy("_good").parquet(path)
    written = spark.read.schema(rows.select(*TYPED_COLUMNS, "line", "_good").schema).parquet(path)
    bad = written.filter(~F.col("_good")).select(*LINE_COLUMNS)
    failed = bad.count()
    if failed:
        log.warning("%d lines fail to parse; they are kept in %s", failed, path)
    return written.filter("_good").select(*TYPED_COLUMNS), bad


# The column that names a result row, per table of the report; visitors have one row only.
REPORT_ITEMS = {
    "unique_visitors": None,
    "event_funnel": "stage",
    "top_categories_browsed": "category",
    "top_categories_purchased": "category",
    "daily_purchases": "Day",
    "hourly_activity": "Hour",
}


def _measures(name: str, rows: DataFrame) -> DataFrame:
    """One row (report, item, measure, value) per result row and value column."""
    item = REPORT_ITEMS[name]
    values = [c for c in rows.columns if c not in (item, "stage_order")]
    cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in values])
    named = rows.select((F.col(item) if item else F.lit("all")).alias("item"), F.explode(cells).alias("cell"))
    return named.select(F.lit(name).alias("report"), "item", "cell.measure", "cell.value")


def uploaded_csv_report(spark: SparkSession, base_dir: str, uploads: str | None = None) -> DataFrame:
    """Visitors, funnel, top categories, daily purchases and hourly activity of uploaded exports, in one table."""
    good, _ = parsed_lines(spark, base_dir, uploads)
    shared_dir(spark)
    cubes = report.activity_cubes(enriched_events(good)).checkpoint()
    items, times = report.item_cube(cubes), report.time_cube(cubes)
    results = {
        "unique_visitors": metrics.unique_visitors(clean_events(good)),
        "event_funnel": metrics.event_funnel(items),
        "top_categories_browsed": rankings.top_categories_browsed(items),
        "top_categories_purchased": rankings.top_categories_purchased(items),
        "daily_purchases": metrics.daily_purchases(times),
        "hourly_activity": metrics.hourly_activity(times),
    }
    first, *others = [_measures(name, rows) for name, rows in results.items()]
    for rows in others:
        first = first.unionByName(rows)
    return first


def latest_sessions(rows: DataFrame) -> DataFrame:
    """Per user with a cart or purchase in a session: carts, purchases and the session of the latest one."""
    acts = rows.filter(F.col("event_type").isin(CART, PURCHASE) & F.col("user_session").isNotNull())
    return acts.groupBy("user_id").agg(
        F.count_if(F.col("event_type") == CART).cast("bigint").alias("carts"),
        F.count_if(F.col("event_type") == PURCHASE).cast("bigint").alias("purchases"),
        F.max(F.struct("event_time", "user_session")).alias("latest"),
    ).select("user_id", "carts", "purchases", F.col("latest.user_session").alias("user_session"))


def uploaded_csv_scores(spark: SparkSession, base_dir: str, uploads: str | None = None) -> DataFrame:
    """Whether each shopper of uploaded exports will purchase, by the saved model and the latest session."""
    model = saved_model(spark, base_dir)
    good, _ = parsed_lines(spark, base_dir, uploads)
    scored = mdl.predict(model, feats.scoring_rows(good), ["user_session"])
    label = F.when(F.col("prediction") == 1.0, "Will Purchase").otherwise("Won't Purchase")
    users = latest_sessions(good).join(scored, "user_session").select("user_id", "carts", "purchases", label.alias("prediction"))
    path = run_dir(spark, "uploaded_csv_scores")
    users.write.parquet(path)
    users = spark.read.schema(users.schema).parquet(path)
    n, yes = users.agg(F.count(F.lit(1)), F.count_if(F.col("prediction") == "Will Purchase")).first()
    log.info("scored %d users: %d will purchase (%.1f%%)", n, yes, 100 * yes / max(n, 1))
    return users


def merge_exports_into_log(spark: SparkSession, base_dir: str, uploads: str | None = None) -> DataFrame:
    """Bring the log and delivered exports into one event table by day, each event once; rows per day.

    The table and the lines that fail to parse lie in the folder ``event_table`` kept for
    ``base_dir``. A run on the same input changes neither.
    """
    root = kept_dir(spark, "event_table", base_dir)
    good, bad = parsed_lines(spark, base_dir, uploads)
    logged, exported = events(spark, base_dir).select(*EVENT_COLUMNS), good.select(*EVENT_COLUMNS)
    add_missing(logged.unionByName(exported), f"{root}/events")
    add_missing(bad.withColumn("event_time", F.lit(None).cast("timestamp")), f"{root}/rejects")
    parts = {"log_rows": logged, "export_rows": exported, "events": read_days(spark, f"{root}/events", EVENT_SCHEMA)}
    counts = None
    for name, rows in parts.items():
        day = F.col(DAY) if DAY in rows.columns else F.to_date("event_time")
        found = rows.groupBy(day.alias(DAY)).agg(*[F.count(F.lit(1)).alias(c) if c == name else F.lit(0).cast("bigint").alias(c) for c in parts])
        counts = found if counts is None else counts.unionByName(found)
    return counts.groupBy(DAY).agg(*[F.sum(c).cast("bigint").alias(c) for c in parts])


# DuckDB statements over the same good lines.
GOOD_EXPORTS_CTE = f"""{EVENT_LINES_CLASSIFIED_CTE},
exported AS (SELECT * FROM classified WHERE good),
named AS (
    SELECT *, CASE WHEN coalesce(category_code, 'empty') <> 'empty' THEN split_part(category_code, '.', 1)
                   WHEN coalesce(brand, 'empty') <> 'empty' THEN brand ELSE 'unknown' END AS category
    FROM exported WHERE event_type IS NOT NULL
)"""

UPLOADED_CSV_REPORT_SQL = f"""
WITH {GOOD_EXPORTS_CTE},
counts AS (
    SELECT count(*) FILTER (event_type = 'view') AS view, count(*) FILTER (event_type = 'cart') AS cart,
           count(*) FILTER (event_type = 'purchase') AS purchase FROM named
),
funnel AS (UNPIVOT counts ON view, cart, purchase INTO NAME stage VALUE n),
hours AS (
    SELECT strftime(event_time, '%H') AS h, count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count, count(*) FILTER (event_type = 'purchase') AS purchase_count
    FROM named GROUP BY 1 HAVING view_count > 0
)
SELECT 'unique_visitors' AS report, 'all' AS item, 'unique_visitors' AS measure, count(DISTINCT user_id)::DOUBLE AS value FROM named
UNION ALL SELECT 'event_funnel', stage, 'events', n FROM funnel
UNION ALL SELECT 'event_funnel', stage, 'percent_of_first', 100.0::DOUBLE * n / nullif((SELECT view FROM counts), 0) FROM funnel
UNION ALL (
    SELECT 'top_categories_browsed', category, 'browsed_category_count', count(*) FROM named
    WHERE event_type IN ('view', 'cart') AND category <> 'unknown' GROUP BY category ORDER BY count(*) DESC, category LIMIT 10
)
UNION ALL (
    SELECT 'top_categories_purchased', category, 'purchased_category_count', count(*) FROM named
    WHERE event_type = 'purchase' AND category <> 'unknown' GROUP BY category ORDER BY count(*) DESC, category LIMIT 10
)
UNION ALL SELECT 'daily_purchases', strftime(event_time, '%d'), 'count', count(*) FROM named WHERE event_type = 'purchase' GROUP BY 2
UNION ALL SELECT 'hourly_activity', h, name, value FROM (UNPIVOT hours ON view_count, cart_count, purchase_count)"""

MERGE_EXPORTS_INTO_LOG_SQL = f"""
WITH {EVENT_LINES_CLASSIFIED_CTE},
both_sources AS (
    SELECT timezone('UTC', event_time) AS event_time, event_type, product_id, category_id, category_code, brand, price,
           user_id, user_session, 1 AS logged FROM shop_events
    UNION ALL
    SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, 0
    FROM classified WHERE good
)
SELECT CAST(event_time AS DATE) AS day, CAST(sum(logged) AS BIGINT) AS log_rows, CAST(sum(1 - logged) AS BIGINT) AS export_rows,
       count(DISTINCT (event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session)) AS events
FROM both_sources GROUP BY 1"""
