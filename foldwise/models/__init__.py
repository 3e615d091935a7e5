"""Learners expressed as aggregations over row blocks so that Spark can distribute their training."""
