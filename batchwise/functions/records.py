"""Human-readable record layouts for report files.

Each layout is a fixed text template with one slot per column, values printed as stored
(integers and decimals in plain decimal notation) and ``null`` for a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report layouts: template and the columns that fill it, in order.
LAYOUTS: dict[str, tuple[str, tuple[str, ...]]] = {
    "traffic_ranking": ("phone=%s, upFlow=%s, downFlow=%s, amountFlow=%s",
                        ("phone", "up", "down", "total")),
    "traffic_totals": ("%s\tupFlow=%s, downFlow=%s, amountFlow=%s",
                       ("phone", "up", "down", "total")),
    "pages": ("page=%s, count=%s", ("page", "n")),
    "order_lines": ("orderId=%s, userId=%s, pdtName=%s, price=%s, num=%s, amountfree=%s",
                    ("order_id", "user_id", "product", "price", "qty", "amount")),
    "joined_orders": ("orderId=%s, userId=%s, userName=%s, userAge=%s, userFriends=%s",
                      ("order_id", "user_id", "name", "age", "friend")),
}


def labelled_line(layout: str, columns: dict[str, str] | None = None) -> Column:
    """One report line per row in ``layout``; ``columns`` renames the layout's slots to the
    DataFrame's column names where they differ."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; choose one of {sorted(LAYOUTS)}")
    template, slots = LAYOUTS[layout]
    names = [(columns or {}).get(slot, slot) for slot in slots]
    return F.format_string(template, *[F.col(n).cast("string") for n in names])


def key_value_line(key, value=None) -> Column:
    """``key<TAB>value``, or the key alone when the value is null or absent."""
    key = F.col(key) if isinstance(key, str) else key
    if value is None:
        return key
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.isNull(), key).otherwise(F.concat(key, F.lit("\t"), value.cast("string")))
