"""Retail and wholesale price rules of the published price tables.

Zero means "no such price". NULL is never treated as zero: it makes a comparison
unknown, so a NULL promotion price does not count as a promotion, and a NULL among
the compared prices keeps the wholesale offer labelled as the retail price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.settings import (
    RETAIL_LOYALTY,
    RETAIL_PROMOTION,
    RETAIL_REGULAR,
    WHOLESALE_QUANTITY_UNKNOWN,
    WHOLESALE_SAME_AS_RETAIL,
    WHOLESALE_TAKING,
)

REGULAR = "vl_preco_regular"
WHOLESALE = "vl_preco_atacado"
QUANTITY = "vl_preco_atacado_quantidade"
PROMOTION = "vl_preco_promocao"
LOYALTY = "vl_preco_fidelidade"

PRICE_LABEL_COLUMNS = (
    "nm_tipo_preco_varejo",
    "vl_preco_varejo",
    "nm_tipo_preco_atacado",
    "vl_preco_atacado",
)


def retail_kind(promotion=PROMOTION, loyalty=LOYALTY) -> Column:
    """Promotion if there is one, else loyalty, else regular."""
    return (
        F.when(F.col(promotion) > 0, F.lit(RETAIL_PROMOTION))
        .when(F.col(loyalty) > 0, F.lit(RETAIL_LOYALTY))
        .otherwise(F.lit(RETAIL_REGULAR))
    )


def retail_price(promotion=PROMOTION, loyalty=LOYALTY, regular=REGULAR) -> Column:
    """First positive of promotion and loyalty, else regular: precedence, not a minimum."""
    return (
        F.when(F.col(promotion) > 0, F.col(promotion))
        .when(F.col(loyalty) > 0, F.col(loyalty))
        .otherwise(F.col(regular))
        .cast("decimal(11,2)")
    )


def wholesale_label(
    wholesale=WHOLESALE, quantity=QUANTITY, regular=REGULAR, promotion=PROMOTION, loyalty=LOYALTY
) -> Column:
    """``LEVANDO <n>`` for a real wholesale offer, else the same-as-retail label.

    An offer is real when the wholesale price is positive and differs from each
    retail price under SQL three-valued logic.
    """
    w = F.col(wholesale)
    q = F.col(quantity)
    distinct_offer = (w > 0) & ~w.isin(F.col(regular), F.col(promotion), F.col(loyalty))
    return (
        F.when(distinct_offer & (q > 0), F.concat(F.lit(WHOLESALE_TAKING), q.cast("string")))
        .when(distinct_offer & (q == 0), F.lit(WHOLESALE_QUANTITY_UNKNOWN))
        .otherwise(F.lit(WHOLESALE_SAME_AS_RETAIL))
    )


def wholesale_price(wholesale=WHOLESALE, promotion=PROMOTION, loyalty=LOYALTY, regular=REGULAR) -> Column:
    """Wholesale price if positive, else the retail price."""
    return (
        F.when(F.col(wholesale) > 0, F.col(wholesale))
        .otherwise(retail_price(promotion, loyalty, regular))
        .cast("decimal(11,2)")
    )


def price_label_columns() -> list[Column]:
    """The four published price columns, computed from the five silver prices."""
    return [
        retail_kind().alias("nm_tipo_preco_varejo"),
        retail_price().alias("vl_preco_varejo"),
        wholesale_label().alias("nm_tipo_preco_atacado"),
        wholesale_price().alias("vl_preco_atacado"),
    ]


def with_price_labels(quotes: DataFrame, *keep: str) -> DataFrame:
    """Project ``keep`` columns of silver quotes plus the four price label columns."""
    return quotes.select(*keep, *price_label_columns())
