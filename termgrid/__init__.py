"""Load class timetables into a dimensional model on Spark and report on their quality."""
