"""sources of the geoloom library."""
