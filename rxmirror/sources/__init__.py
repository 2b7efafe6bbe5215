"""Data sources and sinks: the portal, topics, stored tables and databases."""
