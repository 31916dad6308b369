"""Streaming jobs over arriving files, with checkpointed state and replay-safe sinks."""

from spendscope.streaming.sinks import EpochUpsertSink, latest_by_key

__all__ = ["EpochUpsertSink", "latest_by_key"]
