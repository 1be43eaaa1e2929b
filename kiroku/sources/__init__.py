"""Readers: legacy line files, delimited and fixed-width records, flagged CSV,
workbook sheets and database tables."""
