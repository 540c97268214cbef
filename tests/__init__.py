"""Tests for the aeromargin library."""
