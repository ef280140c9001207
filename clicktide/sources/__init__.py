"""Readers for the feeds, text files and topics that jobs consume."""
