"""Structured Streaming jobs that read from landing directories. Each can be stopped and restarted at any point."""
