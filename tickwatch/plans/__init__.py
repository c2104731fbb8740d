"""Whole jobs and reports over a folder of stored tick tables."""
