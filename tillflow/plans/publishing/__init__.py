"""Tables and extracts for analysts."""
