"""Inflation rates, the price panel, and price analyses by year, area and property type."""
