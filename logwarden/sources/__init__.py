"""Raw and agent log sources, and the sinks that store events, alerts and reports."""
