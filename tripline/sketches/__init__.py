"""Mergeable sketches of key streams, each represented as a DataFrame."""
