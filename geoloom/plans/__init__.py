"""plans of the geoloom library."""
