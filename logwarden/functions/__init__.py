"""Column-level building blocks: grammar patterns and time-zone-free time helpers."""
