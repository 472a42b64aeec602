"""Analyses built on the models: revenue discrepancies, root causes and attribution."""
