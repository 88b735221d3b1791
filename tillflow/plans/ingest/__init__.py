"""Publish orders to the topic and ingest them into the lake."""
