"""Skew-resistant DataFrame operators that keep work distributed when there are hot keys."""
