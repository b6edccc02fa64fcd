"""Pluggable models for LLM inference and language detection."""
