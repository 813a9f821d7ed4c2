"""Readers for the warehouse and landed files, and storage for job output tables."""
