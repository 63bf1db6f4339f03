"""functions of the geoloom library."""
