"""Structured Streaming jobs: incremental ingest, refresh on arrival and live aggregates.

Every stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into marked outputs, skipping a batch whose output is
already marked, so a restart neither loses nor repeats work.
"""
