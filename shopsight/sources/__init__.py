"""Readers for the sales tables and uploaded CSV exports."""
