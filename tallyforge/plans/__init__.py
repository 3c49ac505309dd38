"""Composed jobs: each module turns landed tables into one pipeline output."""
