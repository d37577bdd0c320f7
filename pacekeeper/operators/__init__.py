"""DataFrame-to-DataFrame transformations of the activity pipeline."""
