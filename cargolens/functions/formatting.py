"""Display formatting of money for dashboards (column expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rupee display units: crore (1e7) and lakh (1e5).
CRORE = 10_000_000
LAKH = 100_000


def indian_grouping(amount: Column) -> Column:
    """Whole amount with Indian digit grouping: last three digits, then pairs (12,34,567)."""
    digits = F.abs(F.round(amount, 0)).cast("long").cast("string")
    n = F.length(digits)
    prefix = F.substring(digits, F.lit(1), n - 3)
    grouped_prefix = F.regexp_replace(prefix, r"(\d)(?=(\d{2})+$)", "$1,")
    body = F.when(n > 3, F.concat(grouped_prefix, F.lit(","), F.substring(digits, -3, 3))).otherwise(digits)
    return F.when(amount < 0, F.concat(F.lit("-"), body)).otherwise(body)


def compact_rupees(amount: Column) -> Column:
    """Compact rupee text: '₹1.25 Cr' from a crore, '₹3.40 L' from a lakh, else '₹12,34,567'-style grouping."""
    a = F.abs(amount)
    return (
        F.when(amount.isNull(), F.lit(None))
        .when(a >= CRORE, F.format_string("₹%.2f Cr", amount / CRORE))
        .when(a >= LAKH, F.format_string("₹%.2f L", amount / LAKH))
        .otherwise(F.concat(F.lit("₹"), indian_grouping(amount)))
    )
