"""Ingest of raw API replies: validation, normalization, landing and staging."""
