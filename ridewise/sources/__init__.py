"""Readers and writers at the edges: tables, landing files, lake, database."""
