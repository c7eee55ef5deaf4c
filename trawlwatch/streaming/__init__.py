"""Structured Streaming jobs that produce sessions, verdicts and alerts from live traffic."""
