"""DataFrame -> DataFrame operators of the mirror."""
