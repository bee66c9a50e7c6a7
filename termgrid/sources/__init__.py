"""Readers and writers for upload files, landing directories and published tables."""
