"""Readers and writers for corpus tables, databases, TSV dumps, Pajek files and versioned tables."""
