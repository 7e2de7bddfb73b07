"""Column-expression helpers shared by the operators (text, dates, statistics)."""
