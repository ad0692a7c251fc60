"""Column-expression helpers; all run JVM-side inside whole-stage code generation."""

from heliocast.functions.scalar import (
    WHITESPACE,
    calendar_parts,
    clean_key,
    cyclic_features,
    empty_to_null,
    equal_width_bin,
    folder_of_path,
    hash_uniform,
    hours_between,
    nan_to_null,
    parse_day_first,
    parse_number,
    timestamp_from_parts,
)

__all__ = [
    "WHITESPACE", "calendar_parts", "clean_key", "cyclic_features", "empty_to_null",
    "equal_width_bin", "folder_of_path", "hash_uniform", "hours_between", "nan_to_null", "parse_day_first",
    "parse_number", "timestamp_from_parts",
]
