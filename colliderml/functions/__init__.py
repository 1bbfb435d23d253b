"""Column expressions shared by every job."""

from colliderml.functions.columns import (
    FEATURES,
    FLOAT32_MAX,
    LABEL,
    NUMERIC_COLUMNS,
    clean_feature,
    clean_feature_array,
    clip,
    count_features,
    count_missing,
    narrow_to_float,
    replace_non_finite,
    vector_to_list,
    in_float32_range,
    keyed_uniform,
    utc_date,
    valid_event,
    valid_label,
)
from colliderml.functions.fields import parse_number_field, is_parsable_field

__all__ = [
    "FEATURES",
    "FLOAT32_MAX",
    "LABEL",
    "NUMERIC_COLUMNS",
    "clean_feature",
    "clean_feature_array",
    "clip",
    "count_features",
    "count_missing",
    "narrow_to_float",
    "replace_non_finite",
    "vector_to_list",
    "in_float32_range",
    "keyed_uniform",
    "utc_date",
    "valid_event",
    "valid_label",
    "parse_number_field",
    "is_parsable_field",
]
