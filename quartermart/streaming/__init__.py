"""Structured Streaming jobs that keep mart tables current as raw rows arrive."""
