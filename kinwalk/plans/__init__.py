"""Jobs that combine operators with storage."""
