"""Reusable DataFrame operators: predicates, cleaning, partial aggregation."""
