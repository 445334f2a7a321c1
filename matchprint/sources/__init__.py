"""Readers, writers, stored tables and shared scratch space."""
