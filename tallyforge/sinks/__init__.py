"""Sinks: lake tables, quarantines and load metrics."""
