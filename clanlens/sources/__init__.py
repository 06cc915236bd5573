"""Readers for the input tables and CSV exports, and a store for the output tables."""
