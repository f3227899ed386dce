"""Readers of dump line tables, the archive listing, archives and CSV."""
