"""Column expressions and executor-side array routines."""
