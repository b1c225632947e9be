"""Summaries by reach, river system and basin."""
