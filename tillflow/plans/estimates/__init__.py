"""Approximate metrics from bounded-size sketches."""
