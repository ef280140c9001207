"""Helper functions for the operators. Nearly all are native column expressions that run in the JVM."""
