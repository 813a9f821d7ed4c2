"""Column expressions and calendar arithmetic shared by all reports."""
