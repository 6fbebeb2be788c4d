"""Tests for moodwire."""
