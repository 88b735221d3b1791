"""Reports on stores, products and periods."""
