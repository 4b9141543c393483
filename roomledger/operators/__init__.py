"""DataFrame -> DataFrame operators of the venue analytics."""
