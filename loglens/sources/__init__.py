"""Readers for line tables and text files, and the key/value text writer."""
