"""Column functions for parsing and validating timetable text fields."""
