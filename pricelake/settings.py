"""Business constants of the price survey, gathered in one place.

Every value here defines an output: labels and defaults become column values,
cut-off dates decide which quotes exist, and the text rules decide grouping keys.
A deployment that needs other values builds its own ``Settings`` and passes it on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Accented capitals folded to their base letter, position by position.
ACCENTED_CAPITALS = "ÁÀÃÂÄÉÈÊËÍÌÎÏÓÒÕÔÖÚÙÛÜÇ"
BASE_CAPITALS = "AAAAAEEEEIIIIOOOOOUUUUC"

# Value used where the feed gives no district, street, product, brand or pack.
NOT_INFORMED = "NÃO INFORMADO"
# Brand value of legacy quotes, which carry no brand at all.
BRAND_NOT_INFORMED = "NÃO INFORMADA"

# Origin labels of silver quotes.
ORIGIN_DAILY = "COTACOES"
ORIGIN_LEGACY = "BASE COMPLETA"

# Retail price kinds and wholesale labels of the published price tables.
RETAIL_PROMOTION = "PROMOCAO"
RETAIL_LOYALTY = "FIDELIDADE"
RETAIL_REGULAR = "REGULAR"
WHOLESALE_SAME_AS_RETAIL = "MESMO DE VAREJO"
WHOLESALE_TAKING = "LEVANDO "
WHOLESALE_QUANTITY_UNKNOWN = "LEVANDO QUANTIDADE NÃO INFORMADA"

# Street-type abbreviations of daily addresses, applied in this order as substring replacements.
DAILY_STREET_REPLACEMENTS = (("RUA", "R."), ("AVENIDA", "AV."), ("RODOVIA", ""), (", ,", ", "))
# Street-type abbreviations of legacy street lines, applied in this order.
LEGACY_STREET_REPLACEMENTS = (("RUA", "R."), ("AVENIDA", "AV."), ("ROD. ", ""))

# Image search phrase: prefix, and the marketing marker removed from descriptions.
SEARCH_PREFIX = "PRODUTO "
SEARCH_MARKER = "-( + ) BARATO "


@dataclass(frozen=True)
class Settings:
    """Run-wide rules; the defaults are those of the surveyed city."""

    # Suffix removed from every daily address after upper-casing.
    city_suffix: str = " - CURITIBA/PR"
    # Daily text surveyed before this date is UTF-8 that was read as Latin-1.
    encoding_fixed_from: str = "2023-07-03"
    # Survey date of the daily feed known to be broken; its rows are dropped.
    daily_bad_date: str = "2023-07-03"
    # Legacy rows surveyed on or before this date are known to be broken.
    legacy_last_bad_date: str = "2022-09-26"
    # First survey date of the project; a full backfill starts here.
    first_survey_date: dt.date = dt.date(2022, 6, 21)
    # Horizon of the recent price table, in days back from the run date.
    recent_days: int = 360
    # Products quoted on or after this date are worth an image look-up.
    image_candidates_since: str = "2025-01-01"
    # Wall-clock zone of the run date and of image fetch stamps.
    time_zone: str = "America/Sao_Paulo"
    # Partition column of each published table; None writes it unpartitioned.
    gold_partitions: dict = field(
        default_factory=lambda: {
            "current_prices": "dt_ultima_atualizacao",
            "recent_prices": "dt_referencia",
            "product_dimension": None,
            "store_dimension": None,
        }
    )


DEFAULT_SETTINGS = Settings()
