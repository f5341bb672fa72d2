"""Reusable DataFrame transformations: joins, splits, rankings and profiles."""
