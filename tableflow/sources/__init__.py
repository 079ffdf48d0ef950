"""Inputs: Parquet tables in a folder, strict CSV loads, text files as lines, folder listings."""
