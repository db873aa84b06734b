"""Bronze -> silver: rename the export columns and parse them into exact types.

One ``select`` with no shuffle: the output has exactly one row per raw row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_refinery.functions.parsing import (
    parse_id,
    parse_id_strict,
    parse_money,
    serial_to_date,
    serial_to_date_strict,
)
from sales_refinery.schema import EXPORT_COLUMNS, NO_PAYMENT, NOT_CANCELLED, SILVER_NAMES

# Raw column -> lenient parser for the columns silver converts.
LENIENT_PARSERS = {
    "order_no": parse_id,
    "store_id": parse_id,
    "date_serial": serial_to_date,
    "delivery_fee": parse_money,
    "items_value": parse_money,
    "platform_incentive": parse_money,
    "store_incentive": parse_money,
}

# Strict parsers: ids and serials must be whole numbers; money is as in lenient mode.
STRICT_PARSERS = {
    **LENIENT_PARSERS,
    "order_no": parse_id_strict,
    "store_id": parse_id_strict,
    "date_serial": serial_to_date_strict,
}

# Labels given to missing values (empty strings stay as they are).
DEFAULT_LABELS = {"payment": NO_PAYMENT, "cancel_reason": NOT_CANCELLED}


def conform(bronze: DataFrame) -> DataFrame:
    """Select the twelve export columns under their silver names, values unchanged."""
    return bronze.select(*[F.col(c).alias(SILVER_NAMES[c]) for c in EXPORT_COLUMNS])


def silver_column(raw: str, mode: str = "lenient") -> Column:
    """The silver expression for raw export column ``raw``.

    ``lenient`` turns malformed values into NULL. ``strict`` raises an error when a non-NULL
    value does not parse, so a strict build stops at the first bad row it evaluates.
    """
    if mode not in ("lenient", "strict"):
        raise ValueError(f"mode must be 'lenient' or 'strict', not {mode!r}")
    name = SILVER_NAMES[raw]
    src = F.col(raw)
    parsers = LENIENT_PARSERS if mode == "lenient" else STRICT_PARSERS
    if raw in parsers:
        parsed = parsers[raw](src)
        if mode == "strict":
            failed = src.isNotNull() & parsed.isNull()
            message = F.concat(F.lit(f"cannot parse {raw} = "), src)
            parsed = F.when(failed, F.raise_error(message)).otherwise(parsed)
        return parsed.alias(name)
    if raw in DEFAULT_LABELS:
        return F.coalesce(src, F.lit(DEFAULT_LABELS[raw])).alias(name)
    return src.alias(name)


def to_silver(bronze: DataFrame, mode: str = "lenient", carry: tuple[str, ...] = ()) -> DataFrame:
    """Type and rename every bronze row; ``carry`` names raw columns kept after the silver ones."""
    return bronze.select(*[silver_column(c, mode) for c in EXPORT_COLUMNS], *carry)


def parse_failed(raw: str, mode: str = "lenient") -> Column:
    """True when raw column ``raw`` holds text that the ``mode`` parser refuses."""
    parsers = LENIENT_PARSERS if mode == "lenient" else STRICT_PARSERS
    return F.col(raw).isNotNull() & parsers[raw](F.col(raw)).isNull()
