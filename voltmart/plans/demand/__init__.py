"""Demand forecasts: the projected-demand fact table, raw data quality checks, and planning reports."""
