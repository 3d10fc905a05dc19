"""Readers for the state tables, parsers for landed raw data, and versioned writers."""
