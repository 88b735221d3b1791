"""Audits of the order topic."""
