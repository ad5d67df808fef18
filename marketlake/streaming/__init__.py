"""Structured Streaming jobs that keep trusted and refined tables current as files arrive."""
