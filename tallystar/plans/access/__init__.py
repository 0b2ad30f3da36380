"""Interviews on access to financial services: validation, cross-tabulations and maps."""
