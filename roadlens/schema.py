"""Schemas of the stored tables."""

from pyspark.sql import types as T

# The accident table: the 36 delivered fields, then the load position.
ACCIDENT_FIELDS = (
    ("accident_index", T.StringType()),
    ("accident_year", T.IntegerType()),
    ("accident_reference", T.StringType()),
    ("location_easting_osgr", T.DoubleType()),
    ("location_northing_osgr", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("police_force", T.StringType()),
    ("accident_severity", T.StringType()),
    ("number_of_vehicles", T.IntegerType()),
    ("number_of_casualties", T.IntegerType()),
    ("date", T.StringType()),
    ("day_of_week", T.StringType()),
    ("time", T.StringType()),
    ("local_authority_district", T.StringType()),
    ("local_authority_ons_district", T.StringType()),
    ("local_authority_highway", T.StringType()),
    ("first_road_class", T.StringType()),
    ("first_road_number", T.StringType()),
    ("road_type", T.StringType()),
    ("speed_limit", T.DoubleType()),
    ("junction_detail", T.StringType()),
    ("junction_control", T.StringType()),
    ("second_road_class", T.StringType()),
    ("second_road_number", T.StringType()),
    ("pedestrian_crossing_human_control", T.StringType()),
    ("pedestrian_crossing_physical_facilities", T.StringType()),
    ("light_conditions", T.StringType()),
    ("weather_conditions", T.StringType()),
    ("road_surface_conditions", T.StringType()),
    ("special_conditions_at_site", T.StringType()),
    ("carriageway_hazards", T.StringType()),
    ("urban_or_rural_area", T.StringType()),
    ("did_police_officer_attend_scene_of_accident", T.StringType()),
    ("trunk_road_flag", T.StringType()),
    ("lsoa_of_accident_location", T.StringType()),
    ("source_file", T.StringType()),
    ("line_no", T.LongType()),
)

ACCIDENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACCIDENT_FIELDS])
ACCIDENT_COLUMNS = tuple(n for n, _ in ACCIDENT_FIELDS)
# The fields of one delivery-file line, in file order.
DELIVERY_COLUMNS = ACCIDENT_COLUMNS[:36]

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

POPULATION_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampNTZType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("html", T.StringType(), False),
    ]
)


def string_columns(schema: T.StructType) -> list[str]:
    """Names of the string-typed columns of a schema, in order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
