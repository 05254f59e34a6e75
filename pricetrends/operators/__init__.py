"""Reusable DataFrame operators: summaries, dimension joins, data-quality checks, upserts, graphs."""
