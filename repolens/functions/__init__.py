"""Column expressions shared by the operators (keys, times, numbers, p-values)."""

from repolens.functions.columns import (
    day_first_text,
    erfc,
    european_number,
    join_names,
    month_name,
    parse_time,
    repo_key,
    trim_ws,
)
