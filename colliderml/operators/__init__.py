"""Reusable DataFrame operators: dedup, profiling, splits, scaling, ranks, metrics and models."""
