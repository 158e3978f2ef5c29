"""Streaming and incremental jobs that update stored tables as new data arrives."""
