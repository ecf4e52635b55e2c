"""Stored tables: creation, full replaces, keyed upserts and staged datasets."""
