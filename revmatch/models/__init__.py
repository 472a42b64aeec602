"""Warehouse models: staging, reconciliation, user journey and dimensions."""
