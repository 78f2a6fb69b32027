"""Normalization and tokenization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

# Accented letters in place names, and the base letter of each.
ACCENTED_LETTERS = "áàâãäéèêëíìîïóòôõöúùûüçñ"
BASE_LETTERS = "aaaaaeeeeiiiiooooouuuucn"


def normalize_code(text: Column | str) -> Column:
    """Lowercase and trim a status or other code for comparison."""
    return lower(trim(text))


def normalize_place_name(name: Column | str) -> Column:
    """Lowercase a place name and strip accents and extra spaces. Handles both NFC and NFD input."""
    transliterated = translate(lower(name), ACCENTED_LETTERS, BASE_LETTERS)
    unaccented = regexp_replace(transliterated, r"[\x{0300}-\x{036F}]", "")
    return trim(regexp_replace(unaccented, " +", " "))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words and emoji, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)
