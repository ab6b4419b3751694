"""Column groups and codes for the release data, shared across jobs."""

# A series is tracked across releases; a cell is a single row within one release.
SERIES_KEY_COLUMNS = ["institution", "degree_level"]
CELL_KEY_COLUMNS = [
    "inst_level",
    "institution",
    "degree_level",
    "cipcode",
    "grad_cohort",
]

EARNINGS_COLUMNS = ["y1_p50_earnings", "y5_p50_earnings", "y10_p50_earnings"]
COUNT_COLUMNS = ["y1_ipeds_count", "y5_ipeds_count", "y10_ipeds_count"]
PUBLISHED_COLUMNS = [*CELL_KEY_COLUMNS, *EARNINGS_COLUMNS, *COUNT_COLUMNS, "note"]

LOCATION_COLUMNS = ["name", "st", "lat", "lon"]
EXPANSION_COLUMNS = [
    "opeid",
    "grad_count",
    "date_release",
    "degree_level",
    *LOCATION_COLUMNS,
]

# Aggregation-level codes defined by the publisher.
SINGLE_INSTITUTION = "I"
STATE_AGGREGATE = "S"
ALL_COHORTS = "0000"
ALL_PROGRAMS = "00"
ALL_DEGREE_LEVELS = "00"
DEGREE_LEVELS = ["01", "02", "03", "04", "05", "07", "17", "18"]

INSTITUTION_TOTAL_CODES = {
    "inst_level": SINGLE_INSTITUTION,
    "grad_cohort": ALL_COHORTS,
    "cipcode": ALL_PROGRAMS,
}

# The crosswalk's match-source value for an unmatched id.
NO_MATCH = "5"
