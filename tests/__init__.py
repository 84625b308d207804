"""Tests for the loomhouse package."""
