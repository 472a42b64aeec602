"""Audit the reconciliation: generate findings, verify them against the data, report confirmed ones.

Findings may come from rules, analysts or a language model. All are represented as table rows.
"""
