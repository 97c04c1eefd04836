"""Readers and writers: source tables, CSV zones, stored tables and the relational database."""
