"""Readers and writers for source tables, incoming CSV files, score files and output tables."""
