"""Column expressions shared by the operators: strict number parsing and grid geometry."""
