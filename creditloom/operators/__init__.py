"""DataFrame transformations for any labelled or scored table."""
