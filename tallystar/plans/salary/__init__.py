"""Correlation and regression analysis of staff salaries."""
