"""Reading, validating and writing the tables shared between jobs."""
