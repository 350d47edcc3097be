"""Warehouse jobs and reports, with one package per subject area.

In each package, ``queries`` provides ``(spark, data_dir)`` entry points that run them on a batch of extracts. The
other modules take DataFrames and paths. ``sql`` holds plain SQL reference queries for testing the exact results.
"""
