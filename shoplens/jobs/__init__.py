"""Runnable jobs: each reads the tables of a folder and runs one plan.

A job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet file per table
(``shop_events.parquet``, ``event_lines.parquet``, ``cart_requests.parquet``,
``held_out_purchases.parquet``), and returns the result ``DataFrame``. Parameters
that the analyses need (thresholds, the category studied, sample sizes) are fixed
here as module constants; the plan functions take them as arguments.

Modules: ``analytics`` (cleaning, counts, trends, rankings, abandonment, sessions,
the whole report), ``histories`` (cart-session histories, samples, scoring files),
``models`` (feature rows, training, saved-model checks, scoring), ``shoppers``
(open carts, cart outcomes, returning visitors, buyer value, brand momentum), ``streams``
(export ingest and live counters), ``common`` (table loading and temp views).

Some modules also hold DuckDB SQL that states the same result over the same tables
(registered as views under their table names); the tests compare both.
"""
