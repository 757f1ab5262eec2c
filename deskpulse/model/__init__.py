"""Domain model for support operations: cases, roster entries, thresholds and deliveries."""
