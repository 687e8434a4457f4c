"""Continuous audits over tables that arrive as streams of files."""
