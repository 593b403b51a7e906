"""Readers for the landed topic, stored tables and live streams."""
