"""Structured Streaming loads: change streams into history, history into current."""
