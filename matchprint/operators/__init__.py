"""General-purpose DataFrame operators, with domain-specific operators in sub-packages."""
