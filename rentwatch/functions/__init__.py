"""Column-expression helpers built only from Spark built-in functions (JVM-side, codegen-friendly)."""

from rentwatch.functions.text import (
    mdy_date,
    remove_tokens,
    strip_ws,
    timestamp_ntz_literal,
    to_decimal,
)

__all__ = ["mdy_date", "remove_tokens", "strip_ws", "timestamp_ntz_literal", "to_decimal"]
