"""Readers and writers for CSV, JSON Lines, TFRecord shards, published directories and merged tables."""
