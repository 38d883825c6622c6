"""Column catalogue and column expressions shared by all operators."""
