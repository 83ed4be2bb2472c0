"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from shoplens.plans.prepare import clean_events, enriched_events
from shoplens.session import use_utc
from shoplens.sources.tables import read_events_csv, read_table


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw shop event log: the folder's table, or ``base_dir`` itself where it names a CSV export.

    Jobs that follow stored row order need the Parquet table.
    """
    use_utc(spark)
    if base_dir.rstrip("/").endswith(".csv"):
        return read_events_csv(spark, base_dir)
    return read_table(spark, base_dir, "shop_events")


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed events without null types, missing codes and brands marked 'empty'."""
    return clean_events(events(spark, base_dir))


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events with category, product, Day and Hour."""
    return enriched_events(events(spark, base_dir))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Any table of the folder, with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, base_dir, name)


VIEW_TABLES = ["shop_events", "event_lines", "cart_requests", "held_out_purchases"]


def register_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Register the folder's tables and the clean and enriched events as temp views.

    After this, ``spark.sql("SELECT category, count(*) FROM enriched_events GROUP BY 1")``
    runs against the same definitions the jobs use. Returns the view names.
    """
    use_utc(spark)
    names = []
    for name in VIEW_TABLES:
        try:
            read_table(spark, base_dir, name).createOrReplaceTempView(name)
        except AnalysisException:
            continue
        names.append(name)
    clean_events(spark.table("shop_events")).createOrReplaceTempView("clean_events")
    enriched_events(spark.table("shop_events")).createOrReplaceTempView("enriched_events")
    return names + ["clean_events", "enriched_events"]
