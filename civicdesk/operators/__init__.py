"""DataFrame-to-DataFrame operators: reports, durations, profiling, key checks."""
