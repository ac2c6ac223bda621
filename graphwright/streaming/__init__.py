"""Structured Streaming jobs that keep graph tables current as files arrive."""
