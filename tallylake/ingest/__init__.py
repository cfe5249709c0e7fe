"""Ingestion of raw messages into Bronze: parsing, validation, masking, quarantining and publishing."""
