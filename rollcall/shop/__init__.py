"""Extracts, revenue and draft conversion reports for the photo-book shop."""
