"""Spark jobs that map a partnership's expansion from a series of graduate-count releases."""

__version__ = "0.1.0"
