"""Batch jobs that keep the stored tables current: the daily run, backfills and catch-ups."""
