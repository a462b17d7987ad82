"""Stateful stream operators and helpers that run a stream over all available input."""
