"""DataFrame-to-DataFrame operators: cleaning, rollups, features, windows, evaluation."""
