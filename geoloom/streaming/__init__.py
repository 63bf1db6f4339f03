"""streaming of the geoloom library."""
