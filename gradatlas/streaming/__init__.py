"""Structured Streaming jobs.

Releases can arrive years late and must still be processed, so no job sets a watermark. Every job
stores its checkpoint alongside its tables and records the last batch in each commit, so that a
restart neither loses nor duplicates input.
"""
