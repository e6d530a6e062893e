"""DataFrame-to-DataFrame building blocks of the click pipeline."""
