"""Data sources and sinks: tables, topics, replays, reports and scratch storage."""
