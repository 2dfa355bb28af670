"""Column lists and value tables for the road-incident data set.

Operators take column names as arguments; the lists here are the defaults that the
jobs in ``roadlens.plans`` pass to them.
"""

import datetime as dt

# Substring that marks a text value as missing (case-sensitive).
MISSING_TEXT = "missing"

# Sentinel that the small-area census code uses for "unknown".
LSOA_SENTINEL = "-1"

# Road classes whose road number is recorded as 0.
UNNUMBERED_ROAD_CLASSES = ("C", "Unclassified")

# Columns that must be present for a row to survive cleaning, in the order they are checked.
REQUIRED_EARLY = ("location_easting_osgr", "road_surface_conditions")
REQUIRED_LATE = (
    "first_road_number",
    "second_road_number",
    "light_conditions",
    "carriageway_hazards",
    "special_conditions_at_site",
)
REQUIRED_COLUMNS = REQUIRED_EARLY + REQUIRED_LATE

# Raw authority spellings and their canonical forms (exact whole-value matches).
AUTHORITY_ALIASES = {
    "Edinburgh, City of": "City of Edinburgh",
    "Rhondda, Cynon, Taff": "Rhondda Cynon Taf",
    "Kingston upon Hull, City of": "Kingston upon Hull",
    "Bristol, City of": "City of Bristol",
    "Herefordshire, County of ": "County of Herefordshire",
    "Southampton ": "Southampton",
    "Rugby ": "Rugby",
}
AUTHORITY_COLUMNS = (
    "local_authority_district",
    "local_authority_ons_district",
    "local_authority_highway",
)

# Columns replaced by dictionary codes.
LABEL_ENCODED = (
    "police_force",
    "day_of_week",
    "local_authority_district",
    "local_authority_ons_district",
    "local_authority_highway",
    "pedestrian_crossing_physical_facilities",
    "light_conditions",
    "weather_conditions",
    "road_surface_conditions",
    "special_conditions_at_site",
    "carriageway_hazards",
)
# Two-label columns, also encoded by dictionary code.
BINARY_ENCODED = ("did_police_officer_attend_scene_of_accident", "trunk_road_flag")
# All thirteen columns that get a code dictionary.
DICTIONARY_COLUMNS = LABEL_ENCODED + BINARY_ENCODED

# Columns expanded into one 0/1 indicator per label.
ONE_HOT_COLUMNS = (
    "accident_severity",
    "first_road_class",
    "road_type",
    "junction_control",
    "second_road_class",
    "pedestrian_crossing_human_control",
    "urban_or_rural_area",
)
# Column expanded into indicators for its commonest labels only, and how many.
ONE_HOT_TOP_COLUMN = "junction_detail"
ONE_HOT_TOP_K = 4

# Columns summarised by the top-label report.
TOP_CATEGORY_COLUMNS = ("junction_detail", "road_type", "weather_conditions", "light_conditions")

# Group-mode fills: (filled column, grouping column).
GROUP_MODE_PAIRS = (
    ("road_type", "first_road_class"),
    ("weather_conditions", "road_surface_conditions"),
    ("pedestrian_crossing_physical_facilities", "pedestrian_crossing_human_control"),
    ("lsoa_of_accident_location", "local_authority_district"),
)
LSOA_DEFAULT = "Not Available"

# Columns that do not take part in duplicate detection: key, reference, grid position, load position.
DEDUPE_IGNORED = (
    "accident_index",
    "accident_reference",
    "location_easting_osgr",
    "location_northing_osgr",
    "source_file",
    "line_no",
)

# Load position: the delivery file and line a row came from; it orders deliveries.
LOAD_ORDER = ("source_file", "line_no")
KEY = "accident_index"

# Numeric columns summarised by the statistics jobs.
STAT_COLUMNS = ("number_of_vehicles", "number_of_casualties", "speed_limit", "location_easting_osgr")
IQR_COLUMNS = ("number_of_vehicles", "number_of_casualties")
SCALED_COLUMNS = ("number_of_vehicles", "number_of_casualties", "speed_limit")

# Tokens deleted from population-page names before the containment match, in this order.
CONTAINMENT_TOKENS = ("City of ", "East ", "West ", "North ", "South", " of ")

# Renames applied to district names read from the population page.
PAGE_NAME_RENAMES = {
    "St Helens": "St. Helens",
    "St Albans": "St. Albans",
    "Stratford-on-Avon": "Stratford-upon-Avon",
}

# Day names counted as weekend.
WEEKEND_DAYS = ("Saturday", "Sunday")

# Public holidays of the reporting year.
PUBLIC_HOLIDAYS = {
    dt.date(2000, 1, 3): "New Year",
    dt.date(2000, 4, 21): "Good Friday",
    dt.date(2000, 4, 24): "Easter Monday",
    dt.date(2000, 5, 1): "Early May",
    dt.date(2000, 5, 29): "Spring",
    dt.date(2000, 8, 28): "Summer",
    dt.date(2000, 12, 25): "Christmas Day",
    dt.date(2000, 12, 26): "Boxing Day",
}

# Default row limit for broadcasting a fitted lookup table; larger ones are shuffle-joined.
BROADCAST_ROW_LIMIT = 200_000
