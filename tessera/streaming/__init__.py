"""Continuous ingestion of delivered sales lines with Structured Streaming."""

from tessera.streaming.sales_stream import SalesStream

__all__ = ["SalesStream"]
