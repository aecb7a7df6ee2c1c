"""Demand models: tree-based learners, their ensemble, linear regression and model validation."""
