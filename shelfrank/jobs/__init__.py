"""End-to-end batch jobs. Each writes its results to an output directory, overwriting those of previous runs."""
