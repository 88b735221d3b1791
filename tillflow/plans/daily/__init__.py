"""Daily KPIs and per-minute revenue from bronze."""
