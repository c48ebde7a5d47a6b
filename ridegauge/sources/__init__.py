"""Readers for timetable, live feed and journey search input formats."""
