"""Structured Streaming jobs. None uses a watermark, so late bars and responses are always processed."""
