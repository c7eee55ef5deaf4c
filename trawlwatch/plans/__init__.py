"""Batch jobs that read and write the warehouse: single stages, daily runs, backfills, replays."""
