"""Streaming jobs: keyed upserts, hourly candles and reply landing from streams."""
