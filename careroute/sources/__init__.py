"""Readers for tables at rest, landed JSON records and REST endpoints."""
