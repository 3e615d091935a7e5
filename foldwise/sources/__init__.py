"""Reading input tables, and writing results and fitted models."""
