"""Structured Streaming jobs: broker and folder sources, per-batch results,
checkpointed file sinks that restart without loss or repeats."""
