"""Column expressions shared by batch and streaming jobs."""

from topupflow.functions.expressions import (
    parse_json_object, fee_fen, fee_is_valid, time_millis,
    time_is_invalid, request_hour, is_order, is_recharge, pane_start,
    tick_after,
)

__all__ = [
    "parse_json_object", "fee_fen", "fee_is_valid",
    "time_millis", "time_is_invalid", "request_hour", "is_order",
    "is_recharge", "pane_start", "tick_after",
]
