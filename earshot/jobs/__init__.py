"""Jobs that write their results to a directory and are safe to rerun."""
