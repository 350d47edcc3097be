"""Domain-agnostic DataFrame-to-DataFrame operators."""
