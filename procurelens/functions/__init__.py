"""Column expressions shared by every operator (rounding, labels, quarters, formats)."""

from procurelens.functions.columns import (
    canon_label,
    coerce_date,
    coerce_number,
    format_metric,
    money,
    normalize_quarter,
    null_safe_join,
    period_of,
    quarter_label,
    round_half_up,
    safe_div,
    trim_ws,
)
