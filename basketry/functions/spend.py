"""Purchase totals computed inside the JVM from the nested purchase list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def purchase_total(purchases: str | Column = "purchases") -> Column:
    """Sum of ``item_price`` over a purchase list as a 64-bit integer.

    A NULL list, an empty list, a NULL item and a NULL price all add 0.  The price
    field is extracted before summing so that the Parquet reader only decodes
    ``purchases.item_price`` (nested column pruning).
    """
    col = F.col(purchases) if isinstance(purchases, str) else purchases
    prices = col.getField("item_price")
    summed = F.aggregate(
        prices,
        F.lit(0).cast("long"),
        lambda acc, price: acc + F.coalesce(price.cast("long"), F.lit(0).cast("long")),
    )
    return F.coalesce(summed, F.lit(0).cast("long"))
