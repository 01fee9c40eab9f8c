"""Reusable DataFrame operators: access-log parsing, lookup joins, ranking, sessions, graphs."""
