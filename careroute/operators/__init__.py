"""Relational operators over accounts, roles, requests, routes and the key-value log."""
