"""Globe-section labels for delivery coordinates.

Two rule sets exist:

* :func:`globe_section_legacy` keeps the original labeling function's exact
  behavior: both inputs are truncated to integers; latitude 90 and a NULL
  latitude fall into the southern branch (``'South '`` with a trailing
  space); longitude 0 is East and -180 has no side (NULL label).
* :func:`globe_section` follows the stated delivery rules: ``NE``, ``NW``,
  ``SE``, ``SW``, ``Equator`` or ``Error`` on the untruncated values, with
  longitude 0 counted as West and a NULL coordinate giving NULL.

The legacy rules are also registered as a session SQL function so SQL users
can call ``globe_section_legacy(lat, lon)`` directly; Spark inlines its body
into generated code, so it costs the same as the Column version.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

LEGACY_FUNCTION_NAME = "globe_section_legacy"

# Body of the legacy function over two INT parameters; first matching rule wins.
# ``||`` yields NULL when either side is NULL.
LEGACY_BODY = """
CASE
  WHEN lat < -90 OR lat > 90 THEN 'Error'
  WHEN lon < -180 OR lon > 180 THEN 'Error'
  WHEN lat = 0 THEN 'Equator'
  ELSE (CASE WHEN lat > 0 AND lat < 90 THEN 'North' ELSE 'South ' END)
    || (CASE WHEN lon BETWEEN 0 AND 180 THEN 'East'
             WHEN lon > -180 AND lon <= 0 THEN 'West' END)
END
"""


def register_globe_section_legacy(spark: SparkSession, name: str = LEGACY_FUNCTION_NAME) -> str:
    """Create (or replace) the session SQL function ``name(lat INT, lon INT)``."""
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    spark.sql(
        f"CREATE TEMPORARY FUNCTION {name}(lat INT, lon INT) RETURNS STRING RETURN {LEGACY_BODY}"
    )
    return name


def globe_section_legacy(spark: SparkSession, lat: Column | str, lon: Column | str) -> Column:
    """Call the registered legacy function on coordinates truncated to integers."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    name = register_globe_section_legacy(spark)
    # far outside the valid range any value gives the same label, and a bounded one always fits an integer
    whole = lambda degrees: F.when(degrees.isNotNull(), F.greatest(F.lit(-1000.0), F.least(F.lit(1000.0), degrees))).cast("int")
    return F.call_function(name, whole(lat), whole(lon))


def globe_section(lat: Column | str, lon: Column | str) -> Column:
    """Stated delivery rules on untruncated coordinates."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    north_south = F.when(lat > 0, F.lit("N")).otherwise(F.lit("S"))
    east_west = F.when(lon > 0, F.lit("E")).otherwise(F.lit("W"))
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit(None).cast("string"))
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "Error")
        .when(lat == 0, "Equator")
        .otherwise(F.concat(north_south, east_west))
    )
