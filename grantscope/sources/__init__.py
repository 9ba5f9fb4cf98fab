"""Readers: landed page files, stored tables, the taxonomy and the live API."""
