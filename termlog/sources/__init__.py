"""Readers and writers: the input tables, the stored stage text and the keyed text sink."""
