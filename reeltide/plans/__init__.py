"""Jobs that read from the given paths, transform the data, write the output and report metrics."""
