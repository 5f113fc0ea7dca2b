"""Passenger-specific tables, rules, features and model."""
