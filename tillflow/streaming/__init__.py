"""Structured Streaming jobs that read from the order topic and from bronze.

Each job has its own checkpoint and writes idempotently, so micro-batches are safe to retry.
"""
