"""The trip model and the jobs and reports built on it."""
