"""Readers and writers for raw files, feature tables, prediction files and incremental tables."""
