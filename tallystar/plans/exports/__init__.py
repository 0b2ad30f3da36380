"""Exploratory profiling of raw exports from any domain: sparse column pruning and type inference."""
