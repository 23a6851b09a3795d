"""Reusable table operators: deduplication, quality checks, scalable global ranking
and approximate aggregates."""
