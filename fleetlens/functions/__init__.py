"""Column expressions shared by the operators: built-in Spark expressions, but for the mending of dead letters."""
