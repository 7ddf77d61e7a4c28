"""Factor models: training, scoring and full-catalog retrieval."""
