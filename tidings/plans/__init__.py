"""Composite jobs built from the operators, with entry points over a folder of tables."""
