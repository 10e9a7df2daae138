"""Column expressions that parse raw text and derive geographic codes."""
