"""Reusable DataFrame-to-DataFrame operators of cohort studies."""
