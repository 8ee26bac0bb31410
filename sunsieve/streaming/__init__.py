"""Structured Streaming jobs driven by ingestion time: when the message bus received each row."""
