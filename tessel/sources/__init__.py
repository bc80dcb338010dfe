"""Readers for the shop's raw file formats, writers for its exports, and the table store."""
