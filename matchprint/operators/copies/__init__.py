"""Operators for text fingerprinting and copy detection."""
