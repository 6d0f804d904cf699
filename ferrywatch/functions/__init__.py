"""Column expressions using built-in Spark functions: arithmetic, dates, KPI formulas and display formatting."""
