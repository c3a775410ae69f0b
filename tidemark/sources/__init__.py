"""Readers and writers: the delivered tables, CSV folders, zip drops and stored outputs."""
