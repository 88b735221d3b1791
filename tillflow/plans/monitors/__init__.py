"""Real-time streaming metrics."""
