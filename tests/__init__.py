"""Tests for the cellcast library."""
