"""Reading tables, versioned writes, the run log and schema conformance."""
