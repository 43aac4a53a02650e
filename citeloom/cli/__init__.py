"""Command-line interface: one command per job and stream, and one for the named queries."""
