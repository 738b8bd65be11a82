"""Column expressions shared by the operators (all built-in Spark functions)."""

from demandspark.functions.columns import (
    ORDER_OFFSETS,
    SNAPSHOT_OFFSETS,
    add_hours,
    iso_week,
    local_time,
    ntz,
    parse_date_text,
    parse_decimal_text,
    parse_int_text,
    round_half_away,
    safe_div,
    title_label,
    weekday_mon0,
)

__all__ = ["ORDER_OFFSETS", "SNAPSHOT_OFFSETS", "add_hours", "iso_week", "local_time", "ntz", "parse_date_text",
           "parse_decimal_text", "parse_int_text", "round_half_away", "safe_div", "title_label", "weekday_mon0"]
