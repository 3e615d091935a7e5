"""Preprocessing steps that are fitted on training rows only and can then be applied to any DataFrame."""
