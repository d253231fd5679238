"""Column expressions for connection-log fields."""

from starhouse.functions.log_fields import (
    MISSING_TOKENS,
    city_of,
    date_parts,
    failure_flag,
    flag_to_text,
    is_failure,
    is_success,
    locality_parts,
    missing_to_null,
    parse_event_day,
    province_of,
    too_long,
    total_attempts,
    update_status,
)

__all__ = [
    "MISSING_TOKENS",
    "city_of",
    "date_parts",
    "failure_flag",
    "flag_to_text",
    "is_failure",
    "is_success",
    "locality_parts",
    "missing_to_null",
    "parse_event_day",
    "province_of",
    "too_long",
    "total_attempts",
    "update_status",
]
