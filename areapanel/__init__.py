"""areapanel: area-by-period panel analytics on Spark.

Cleans wide and long public-statistics tables into one long area x period
panel, computes per-capita rates, ratios and period-over-period changes,
classes two measures into a bivariate quantile class, and attaches boundary
polygons and colours to produce map-ready layers.
"""

__version__ = "0.1.0"
