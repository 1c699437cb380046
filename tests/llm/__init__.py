"""Tests for the operators that preprocess text for language model training."""
