"""DataFrame-to-DataFrame operators of the preparation and planning stages."""
