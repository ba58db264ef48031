"""Readers: stored tables, exported files and the paged indicator API."""
