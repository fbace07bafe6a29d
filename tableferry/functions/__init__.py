"""Column functions: value rules, other dialects' semantics, tolerant equality and safe names."""
