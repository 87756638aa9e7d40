"""DataFrame-to-DataFrame transformations. None of them reads or writes an explicit path."""
