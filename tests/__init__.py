"""Tests for the tallystar library."""
