"""Readers and writers: exported tabs, stored tables, per-run folders, JSON state and shared scratch space."""
