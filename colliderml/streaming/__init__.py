"""Structured Streaming jobs: incremental CSV ingestion, running profiles and streaming scoring.

Every job records its progress in a checkpoint folder and writes through a
sink that tolerates replays (the file sink's commit log, or idempotent
per-epoch writes), so a stop and restart neither skips nor repeats input.
By default a trigger takes every file that has landed; ``files_per_batch``
caps it. Large epochs matter for the scoring stream, whose every epoch is an
upsert into the keyed score table.
"""
