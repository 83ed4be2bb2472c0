"""Reusable DataFrame operators: top-k, ranks within groups, stored order, type counts."""
