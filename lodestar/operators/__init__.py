"""DataFrame-to-DataFrame operators of the places and indicators flows."""
