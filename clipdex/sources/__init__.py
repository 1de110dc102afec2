"""Readers and writers for the tables and file formats, and the shared scratch folder."""
