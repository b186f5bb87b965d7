"""Structured Streaming jobs. Each checkpoints its progress, resumes from it, and is idempotent on batch replay."""
