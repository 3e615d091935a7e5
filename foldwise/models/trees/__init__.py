"""Decision trees, forests and boosting on binned columns."""
