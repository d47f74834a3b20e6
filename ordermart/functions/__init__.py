"""Column-expression helpers and business rules shared by every layer."""
