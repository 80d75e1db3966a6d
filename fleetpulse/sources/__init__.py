"""Read raw telemetry with explicit schemas and manage job output tables."""
