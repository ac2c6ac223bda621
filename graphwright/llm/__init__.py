"""Preparation of training text: filtering, de-duplication, scoring and token output."""
