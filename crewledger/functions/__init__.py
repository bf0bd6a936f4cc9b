"""Column expressions shared by the plans. All use Spark built-ins and take column names or SQL expressions."""
