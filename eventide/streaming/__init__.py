"""Structured Streaming forms: file streams, replay-safe sinks, stateful processors
and materialized tables."""
