"""Schemas and readers for raw CSV exports and for the tables loaded from them."""
