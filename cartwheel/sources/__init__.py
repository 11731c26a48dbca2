"""Readers for landed retail data."""
