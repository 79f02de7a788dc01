"""Structured Streaming jobs that incrementally update the campaign's tables as files arrive."""
