"""Streaming jobs that keep the published tables current as data lands."""
