"""File-stream ingestion and streaming de-duplication with checkpoints."""
