"""DataFrame-to-DataFrame steps. Each takes DataFrames and column names and returns a lazy
DataFrame; nothing here collects rows except where a job must act on a small report."""
