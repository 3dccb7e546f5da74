"""Readers and writers for the clinical tables, the lake zones and streams."""
