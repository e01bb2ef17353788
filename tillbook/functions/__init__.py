"""Column expressions shared by the operators: periods, parsing, formatting and text."""
