"""Preparation of training text at scale: filters, deduplication, scoring, archives and tokens."""
