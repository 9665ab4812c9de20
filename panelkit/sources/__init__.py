"""Read source data and write results."""
