"""Readers and writers for the engine's inputs and stored tables."""
