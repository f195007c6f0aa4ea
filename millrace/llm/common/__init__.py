"""Shared utilities for the text and vector operators."""
