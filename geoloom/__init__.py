"""geoloom: geospatial analytics on unmodified Spark.

Geometry is a plain struct column, predicates are built-in higher-order
functions, spatial joins are equi-joins on grid cells, and Python runs in tasks
only at file boundaries (WKB, GeoParquet footers, shapefiles) and for convex
hulls, always over Arrow batches.
"""
