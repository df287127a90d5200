"""Structured Streaming jobs over the purchase log and the listing change feed."""

from marketlens.streaming.runner import read_stream, read_table_stream, stream_pattern, finish

__all__ = ["read_stream", "read_table_stream", "stream_pattern", "finish"]
