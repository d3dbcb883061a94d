"""Readers of the exports and writers of the report."""
