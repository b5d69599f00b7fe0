"""Column expressions used by the studies.

Every helper takes and returns a ``pyspark.sql.Column`` built from built-in
functions, so the work stays inside the JVM and whole-stage code generation;
no Python UDF is involved.
"""

from areapanel.functions.text import (
    after_first_comma,
    first_token,
    pad_code,
    title_case,
)
from areapanel.functions.numbers import (
    parse_decimal,
    parse_grouped_whole,
    parse_whole,
    percent_change,
    rate_percent,
    ratio_percent,
    rescale_area_code,
)
from areapanel.functions.classes import (
    CLASS_COLORS,
    class_color,
    class_label,
    layer_name,
    pair_layer_name,
    period_label,
)

__all__ = [
    "CLASS_COLORS",
    "after_first_comma",
    "class_color",
    "class_label",
    "first_token",
    "layer_name",
    "pad_code",
    "pair_layer_name",
    "parse_decimal",
    "parse_grouped_whole",
    "parse_whole",
    "percent_change",
    "period_label",
    "rate_percent",
    "ratio_percent",
    "rescale_area_code",
    "title_case",
]
