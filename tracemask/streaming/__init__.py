"""Structured Streaming jobs: running itemset support, continuous suppression,
incremental check-in trajectories and upserts."""
