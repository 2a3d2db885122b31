"""Data quality: source profiling, integrity checks, violation reports and reconciliations."""
