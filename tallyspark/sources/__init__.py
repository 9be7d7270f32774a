"""Readers that turn text inputs (JSON documents, SQL ``INSERT`` dumps) into
typed tables, setting apart what cannot be read."""
