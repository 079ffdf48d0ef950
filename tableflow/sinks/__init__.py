"""Outputs: whole-table replace, staging tables, CSV exports, topics and file delivery."""
