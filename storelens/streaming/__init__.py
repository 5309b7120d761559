"""Structured Streaming jobs: continuous bronze ingest, live store-hours and alarms.

Every query writes through a checkpointed file sink, which commits each
micro-batch exactly once: a stopped query restarted on the same checkpoint
resumes from its recorded progress without losing or repeating rows.
"""
