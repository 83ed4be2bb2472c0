"""shoplens: clickstream analytics for online-shop event logs, written as Spark jobs.

The package cleans and enriches raw shop events (views, carts, purchases), answers the
usual merchandising questions as DataFrame plans, ingests raw CSV exports with a
quarantine for bad lines, trains and applies a purchase-prediction pipeline with Spark
ML, and keeps the main counters up to date with Structured Streaming.

Every public function takes and returns a ``DataFrame`` (or writes one), so Catalyst
plans the whole job and nothing is collected to the driver.
"""

__all__ = ["schema", "session"]
