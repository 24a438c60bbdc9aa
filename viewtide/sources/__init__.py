"""Readers and writers for input tables, JSON file directories, and tables that tolerate failed writes."""
