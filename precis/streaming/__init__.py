"""Structured Streaming jobs that keep corpus tables, weights and summaries current as files arrive."""
