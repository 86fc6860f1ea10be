"""Column expressions shared by the operators. All are native Spark expressions."""

from wavelake.functions.columns import (
    digits_only,
    is_whole_number_text,
    pad_zero,
    repeatable_uniform,
    round_share,
    slash_key,
    tail,
    whole_number_text,
)
from wavelake.functions.ordinal import ISCED_LEVELS, ordinal_label, ordinal_max, ordinal_rank

__all__ = [
    "ISCED_LEVELS",
    "digits_only",
    "is_whole_number_text",
    "ordinal_label",
    "ordinal_max",
    "ordinal_rank",
    "pad_zero",
    "repeatable_uniform",
    "round_share",
    "slash_key",
    "tail",
    "whole_number_text",
]
