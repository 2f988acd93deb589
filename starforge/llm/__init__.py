"""Preparing text for training: filtering, de-duplication, mixing, search and encoding."""
