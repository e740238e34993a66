"""DataFrame-in, DataFrame-out operators of the dictionary and its history."""
