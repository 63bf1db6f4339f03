"""operators of the geoloom library."""
