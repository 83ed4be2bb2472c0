"""Readers for event logs, scoring files and raw CSV export lines."""
