"""Utilities for scalable query plans: skew-aware joins, ranking and scratch tables."""
