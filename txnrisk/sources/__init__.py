"""Readers and writers: input tables, CSV exports, topics, alert stores and metrics reports."""
