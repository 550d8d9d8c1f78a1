"""Readers for source tables and exports, and writers for reports and persisted tables."""
