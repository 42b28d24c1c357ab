"""Skew-resistant DataFrame operators, independent of the property price domain."""
