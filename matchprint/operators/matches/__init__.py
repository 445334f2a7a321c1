"""Operators over players, matches and results."""
