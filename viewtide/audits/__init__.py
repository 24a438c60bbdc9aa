"""Data quality reports on landing files, their payloads and the silver tables."""
