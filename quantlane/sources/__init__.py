"""Readers and writers: raw tables, the bar store, the index series and signal payloads."""
