"""Column expressions and text parsers used by the operators."""
