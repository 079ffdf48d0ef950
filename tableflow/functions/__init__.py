"""Scalar column expressions: year text, digit filter, number parsing, line splitting,
tag normalisation and local date stamps."""

from tableflow.functions.text import (
    DECIMAL_NUMBER_PATTERN,
    DIGIT_PATTERN,
    drop_final_cr,
    has_digit,
    is_decimal_number,
    lenient_double,
    normalized_tag,
    plain_number,
    positional_fields,
    split_element,
    split_fields,
    strict_double,
    strip_quotes_and_crlf,
    year_text,
)
from tableflow.functions.time import (
    DEFAULT_ZONE,
    instant_to_utc_wall,
    iso_utc_text_to_utc_wall,
    local_date_stamp,
    local_date_stamp_of_utc_wall,
    today_stamp,
)

__all__ = [
    "DECIMAL_NUMBER_PATTERN",
    "DEFAULT_ZONE",
    "DIGIT_PATTERN",
    "drop_final_cr",
    "has_digit",
    "instant_to_utc_wall",
    "is_decimal_number",
    "iso_utc_text_to_utc_wall",
    "lenient_double",
    "local_date_stamp",
    "local_date_stamp_of_utc_wall",
    "normalized_tag",
    "plain_number",
    "positional_fields",
    "split_element",
    "split_fields",
    "strict_double",
    "strip_quotes_and_crlf",
    "today_stamp",
    "year_text",
]
