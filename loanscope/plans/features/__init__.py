"""Feature engineering and feature profiling jobs."""
