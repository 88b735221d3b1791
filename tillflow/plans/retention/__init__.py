"""Named queries that archive or purge bronze rows."""
