"""Column expressions shared by the operators."""

from batchwise.functions.records import LAYOUTS, key_value_line, labelled_line
from batchwise.functions.text import (drop_one_cr, integer_field, request_fields, space_tokens,
                                      split_last, tab_fields)

__all__ = ["LAYOUTS", "key_value_line", "labelled_line", "drop_one_cr", "integer_field",
           "request_fields", "space_tokens", "split_last", "tab_fields"]
