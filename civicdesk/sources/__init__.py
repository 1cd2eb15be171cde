"""Readers for the inputs: stored tables, recorded API pages, CSV extracts."""
