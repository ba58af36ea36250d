"""Whole jobs: each reads a folder of raw tables and returns its result table."""
