"""Tests for the LLM training data operators. All text and personal data are synthetic."""
