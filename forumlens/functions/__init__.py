"""Column expressions shared by the jobs: dates, periods and text keys."""
