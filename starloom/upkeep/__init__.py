"""Warehouse maintenance: reloads, the star schema and view refreshes that follow them, and data erasure."""
