"""Data sources and sinks: the landing zone, the topic, the serving table, the lake and the shared workspace."""
