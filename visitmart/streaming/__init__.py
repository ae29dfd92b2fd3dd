"""Structured Streaming jobs over the live event topic and incoming web log files."""
