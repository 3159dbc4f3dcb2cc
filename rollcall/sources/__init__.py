"""Readers for the service's tables, its database, the shop's exports and the raw log."""
