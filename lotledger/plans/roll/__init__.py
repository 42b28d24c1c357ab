"""Maintenance of the stored roll: ingesting deliveries, applying corrections and publishing."""
