"""Typed readers and writers of the venue tables."""
