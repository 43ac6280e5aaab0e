"""Column expressions: wire format, schema conformance, event time, tenants."""
