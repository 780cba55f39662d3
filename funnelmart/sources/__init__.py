"""Readers for raw tables and exports, and storage for results."""
