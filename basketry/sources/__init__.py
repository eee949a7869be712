"""Readers and writers for the tables basketry works on."""
