"""Readers for stored tables, landing zone files, the weather service and relational databases."""
