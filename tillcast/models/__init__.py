"""Forecast models: scoring revenue totals, model persistence and training on historical sales."""
