"""Maintenance and reporting jobs for the loaded insurance records."""
