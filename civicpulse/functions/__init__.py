"""Column expressions: parsing raw feed text and formatting days and labels."""

from civicpulse.functions.parsing import (
    blank_to_null,
    is_blank,
    parse_day,
    parse_ssa,
    parse_day_argument,
)
from civicpulse.functions.formatting import (
    day_text,
    day_label,
    flip_day_text,
    epoch_ms,
    label_concat,
    ssa_label,
    plate_form,
    type_form,
)

__all__ = [
    "blank_to_null", "is_blank", "parse_day", "parse_ssa", "parse_day_argument",
    "day_text", "day_label", "flip_day_text", "epoch_ms", "label_concat", "ssa_label",
    "plate_form", "type_form",
]
