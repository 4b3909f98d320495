"""Column expressions that use only built-in functions and work in both batch and streaming."""
