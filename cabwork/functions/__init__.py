"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from cabwork.functions.columns import (
    day_start,
    month_start,
    payment_type_description,
    period_text,
    route_label,
    to_integer,
    to_numeric,
    to_timestamp_ntz,
    trip_key,
)
