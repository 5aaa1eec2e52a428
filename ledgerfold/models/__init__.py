"""Models trained on the features, with time-based splits to prevent target leakage."""
