"""DataFrame transformations for reporting on the feed, prices and scores."""
