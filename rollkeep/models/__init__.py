"""Lightweight models over rollups. Spark computes the aggregates needed for fitting and applies the fitted model."""
