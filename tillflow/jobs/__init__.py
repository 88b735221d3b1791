"""Idempotent batch jobs on the lake. Each overwrites its output or appends only missing data."""
