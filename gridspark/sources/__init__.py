"""Readers and writers: raw tables in, typed tables and parameter files out."""
