"""DataFrame-to-DataFrame operators for wrangling, profiling, sampling and scoring."""
