"""Idempotent batch jobs that write to a store."""
