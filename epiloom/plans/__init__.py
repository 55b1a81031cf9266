"""Jobs that read inputs, apply operators and write results, and are safe to rerun."""
