"""Data that drives the operators: department buckets, decodes, table layouts and forms."""
