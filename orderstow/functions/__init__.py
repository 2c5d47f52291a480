"""Column expressions shared by the operators and jobs. None of them is a UDF."""
