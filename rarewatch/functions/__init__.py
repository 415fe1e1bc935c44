"""Column expressions shared by the operators; all are built-in Spark SQL, so they stay in codegen."""
