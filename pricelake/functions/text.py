"""Column functions that clean and split survey text.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
Replacements match substrings on purpose (``PERUANA`` becomes ``PER.NA``): the
cleaned values are grouping keys of the quote history and must stay stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.settings import (
    ACCENTED_CAPITALS,
    BASE_CAPITALS,
    DAILY_STREET_REPLACEMENTS,
    LEGACY_STREET_REPLACEMENTS,
    NOT_INFORMED,
    SEARCH_MARKER,
    SEARCH_PREFIX,
)

_LATIN1_ONLY = "\\A[\\u0000-\\u00FF]*\\z"

# Characters whose capital has several letters, and private-use characters that hold their place.
WITHOUT_ONE_CAPITAL = "".join(chr(i) for i in range(0x10000) if len(chr(i).upper()) > 1)
_STAND_INS = "".join(chr(0xF0000 + i) for i in range(len(WITHOUT_ONE_CAPITAL)))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_replace(c: Column, search: str, replacement: str) -> Column:
    return F.replace(c, F.lit(search), F.lit(replacement))


def repair_encoding(c, before_fix) -> Column:
    """Undo UTF-8 text that was read as Latin-1, where ``before_fix`` is true.

    The text is re-encoded to Latin-1 bytes and decoded as UTF-8 only when every
    character fits in Latin-1 and the bytes are valid UTF-8; anything else, such as
    text that is already correct, is returned unchanged.
    """
    c = _col(c)
    as_utf8 = F.encode(c, "ISO-8859-1").cast("string")
    repaired = F.when(c.rlike(_LATIN1_ONLY), F.when(F.is_valid_utf8(as_utf8), as_utf8))
    return F.when(_col(before_fix), F.coalesce(repaired, c)).otherwise(c)


def upper_case(c) -> Column:
    """Upper case, character by character: one whose capital has several letters, like ``ß``, stays."""
    c = _col(c)
    kept = F.translate(F.upper(F.translate(c, WITHOUT_ONE_CAPITAL, _STAND_INS)), _STAND_INS, WITHOUT_ONE_CAPITAL)
    return F.when(F.length(F.upper(c)) == F.length(c), F.upper(c)).otherwise(kept)


def fold_accents(c) -> Column:
    """Replace accented capitals by their base letter; other characters stay."""
    return F.translate(_col(c), ACCENTED_CAPITALS, BASE_CAPITALS)


def normalize_text(c, before_fix=None) -> Column:
    """Repair (optionally), upper-case and fold accents: the daily text form."""
    c = _col(c)
    if before_fix is not None:
        c = repair_encoding(c, before_fix)
    return fold_accents(upper_case(c))


def strip_city(c, suffix: str) -> Column:
    """Remove every occurrence of the city suffix."""
    return _lit_replace(_col(c), suffix, "")


def _apply_replacements(c: Column, pairs) -> Column:
    for search, replacement in pairs:
        c = _lit_replace(c, search, replacement)
    return c


def address_parts(c) -> Column:
    """Pieces of a normalised daily address split on ``' - '``."""
    return F.split(_col(c), " - ", -1)


def street_line(parts: Column) -> Column:
    """First address piece with street types abbreviated and trimmed."""
    line = F.coalesce(F.get(parts, 0), F.lit(NOT_INFORMED))
    return F.trim(_apply_replacements(line, DAILY_STREET_REPLACEMENTS))


def district(parts: Column) -> Column:
    """Second address piece, or the not-informed marker."""
    return F.coalesce(F.get(parts, 1), F.lit(NOT_INFORMED))


def _number_token(line: Column) -> Column:
    digits_and_spaces = F.regexp_replace(line, "[^0-9\\s]", "")
    return F.element_at(F.split(digits_and_spaces, " ", -1), -1)


def house_number(line) -> Column:
    """Last space-separated token of the line once all but digits and spaces are removed."""
    return F.trim(F.regexp_replace(_number_token(_col(line)), "\\s+", " "))


def street_name(line) -> Column:
    """The street line without its house-number token (every occurrence) and commas."""
    line = _col(line)
    without_number = F.replace(line, _number_token(line), F.lit(""))
    without_commas = _lit_replace(without_number, ",", "")
    return F.trim(F.regexp_replace(without_commas, "\\s+", " "))


def abbreviate_legacy_street(c) -> Column:
    """Legacy street line: upper-case, abbreviate street types, fold accents; no trim."""
    return fold_accents(_apply_replacements(upper_case(c), LEGACY_STREET_REPLACEMENTS))


def description_parts(c) -> Column:
    """Segments of a normalised description split at every ``' -'``, empties kept."""
    return F.split(_col(c), " -", -1)


def product_name(parts: Column) -> Column:
    return F.coalesce(F.get(parts, 0), F.lit(NOT_INFORMED))


def product_brand(parts: Column) -> Column:
    """Second segment when the description holds at least two separators."""
    return F.coalesce(F.when(F.size(parts) >= 3, F.get(parts, 1)), F.lit(NOT_INFORMED))


def product_pack(parts: Column) -> Column:
    """Last segment: the whole text when there is no separator."""
    return F.coalesce(F.element_at(parts, -1), F.lit(NOT_INFORMED))


def compose_description(name, quantity, unit) -> Column:
    """Legacy ``<name> -<quantity> <unit>`` in original case; NULL if any part is NULL."""
    return F.concat(_col(name), F.lit(" -"), _col(quantity), F.lit(" "), _col(unit))


def compose_pack(quantity, unit) -> Column:
    """Legacy ``<quantity> <unit>`` with every ``.0`` substring removed."""
    return _lit_replace(F.concat(_col(quantity), F.lit(" "), _col(unit)), ".0", "")


def search_phrase(description) -> Column:
    """Image search text: marker and hyphens removed, product prefix added."""
    cleaned = _lit_replace(_lit_replace(_col(description), SEARCH_MARKER, ""), "-", "")
    return F.concat(F.lit(SEARCH_PREFIX), cleaned)


def strip_apostrophes(c) -> Column:
    return _lit_replace(_col(c), "'", "")
