"""Readers for the rating log, raw rating lines, catalogue and movie features."""
