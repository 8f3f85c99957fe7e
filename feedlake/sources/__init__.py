"""feedlake."""
