"""Readers, writers, catalog tables and database import and export."""
