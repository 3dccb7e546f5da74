"""Structured Streaming jobs over the vital-sign, access-log and message streams."""
