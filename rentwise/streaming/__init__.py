"""Structured Streaming jobs over landing folders of raw listings and saved pages."""
