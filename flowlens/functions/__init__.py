"""Null-safe scalar expressions shared by batch and streaming plans."""

from flowlens.functions.scalars import (
    calendar_parts, epoch_to_text, epoch_seconds, int_text, last_octet,
    numeric_text, pace, safe_ratio,
)
from flowlens.functions.messages import decode_json_fields, encode_json
