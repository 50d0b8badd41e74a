"""Composed jobs and the named queries over the input tables."""
