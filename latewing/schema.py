"""Column names and table schemas shared by the layers, models and streams."""

RECORD_ID = "record_id"
LABEL = "is_delayed"

ROUTE = ("origin", "dest")
CODE_COLUMNS = ("airline", *ROUTE)
FLAG_COLUMNS = ("cancelled", "diverted")
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
CAUSE_COLUMNS = tuple(f"{cause}_delay" for cause in DELAY_CAUSES)

# Flight report columns retained in silver, in order.
CORE_COLUMNS = (
    "month",
    "day_of_week",
    "dep_time",
    "arr_time",
    "crs_dep_time",
    "crs_arr_time",
    *CODE_COLUMNS,
    "distance",
    "dep_delay",
    "arr_delay",
    *FLAG_COLUMNS,
    *CAUSE_COLUMNS,
)
NUMERIC_COLUMNS = tuple(name for name in CORE_COLUMNS if name not in CODE_COLUMNS)
SILVER_TYPES = {
    **dict.fromkeys(CORE_COLUMNS, "double"),
    **dict.fromkeys(CODE_COLUMNS, "string"),
    **dict.fromkeys(FLAG_COLUMNS, "int"),
}
SILVER_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in SILVER_TYPES.items())

# Building gold requires every core column except the optional ones.
OPTIONAL_COLUMNS = ("dep_time", "arr_time", *CAUSE_COLUMNS)
REQUIRED_COLUMNS = tuple(name for name in CORE_COLUMNS if name not in OPTIONAL_COLUMNS)

# Silver drops flights with a missing measure; gold also drops those with a missing schedule value.
MEASURE_COLUMNS = ("dep_delay", "arr_delay", "distance")
SCHEDULE_COLUMNS = (
    "month",
    "day_of_week",
    "crs_dep_time",
    "crs_arr_time",
    *CODE_COLUMNS,
)

# The model's eleven input features, in order.
TRIP_FEATURES = (
    "month",
    "day_of_week",
    "dep_hour",
    "is_weekend",
    "distance",
    "sched_duration",
)
RATE_FEATURES = ("route_delay_rate", "airline_delay_rate")
CODE_FEATURES = ("airline_enc", "origin_enc", "dest_enc")
FEATURE_COLUMNS = (*TRIP_FEATURES, *RATE_FEATURES, *CODE_FEATURES)

GOLD_COLUMNS = (*TRIP_FEATURES, *RATE_FEATURES, LABEL, *CODE_COLUMNS, "time_of_day")

# Carrier-reported fields, shared by original reports and corrections.
REPORT_TYPES = {
    "fl_date": "date",
    "month": "int",
    "day_of_week": "int",
    "airline": "string",
    "flight_number": "int",
    "tail_number": "string",
    "origin": "string",
    "origin_city": "string",
    "dest": "string",
    "crs_dep_time": "int",
    "dep_time": "int",
    "dep_delay": "double",
    "crs_arr_time": "int",
    "arr_time": "int",
    "arr_delay": "double",
    "cancelled": "int",
    "diverted": "int",
    "distance": "double",
    **dict.fromkeys(CAUSE_COLUMNS, "double"),
    "remarks": "string",
}
REPORT_COLUMNS = tuple(REPORT_TYPES)
_REPORT_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in REPORT_TYPES.items())

# Timestamps are UTC stored as timestamp_ntz, so no result depends on the session time zone.
FLIGHT_SCHEMA = f"record_id bigint, {_REPORT_FIELDS}, reported_at timestamp_ntz"
CORRECTION_SCHEMA = (
    "correction_id bigint, record_id bigint, issued_at timestamp_ntz, withdrawn boolean, "
    + _REPORT_FIELDS
)
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, airline_name string, origin string, "
    "dest string, month_name string, day_name string, dep_hour int, distance int, "
    "sched_duration int"
)
REPLY_SCHEMA = (
    "reply_id bigint, request_id bigint, replied_at timestamp_ntz, http_status int, "
    "reply_body string"
)
