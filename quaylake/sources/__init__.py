"""Readers: the landed timetable lake, stored feed archives and the portal catalog."""
