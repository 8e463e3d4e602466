"""End-to-end workflows composed from operators, sources and models."""
