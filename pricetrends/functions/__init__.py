"""Column expressions shared by the reports: validity, dates, changes, labels, text parsing."""
