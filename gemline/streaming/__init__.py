"""Structured Streaming: the order-file stream, replay-safe appends and upserts."""
from gemline.streaming.source import read_order_stream

__all__ = [
    "read_order_stream",
]
