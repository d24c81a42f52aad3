"""Column expressions shared by the operators: term and word extraction, field
splitting, strict number parsing and date helpers. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
