"""Streaming and incremental jobs that keep results current as condition rows arrive."""
