"""Reusable DataFrame transformations that handle data skew from hot keys."""
