"""Idempotent sinks: repeated or interrupted runs neither lose nor duplicate rows."""
