"""Readers and writers: declared-schema tables, raw intake lines, JSON reports, models."""
