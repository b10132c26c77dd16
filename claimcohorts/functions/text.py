"""Column expressions for cleaning text typed or pasted into spreadsheets."""

import re
import unicodedata
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

# Characters that expand to multiple ASCII characters.
ASCII_EXPANSIONS = {
    "ß": "ss",
    "ẞ": "SS",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "…": "...",
}

# Typographic quotes and dashes, mapped to their ASCII equivalents.
PUNCTUATION_TO_ASCII = {
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    **{chr(dash): "-" for dash in range(0x2010, 0x2016)},
}

# Unicode blocks containing Latin letters with accents or strokes.
LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00), range(0x212A, 0x212C))

LATIN_DIACRITICS_PATTERN = r"(?<=[A-Za-z])\p{M}+"
# Skip single ASCII spaces so that typical text needs few replacements.
IRREGULAR_WHITESPACE_PATTERN = r"(?U)\s{2,}|[\s&&[^ ]]"


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each accented or stroked Latin letter to its base letter using the Unicode database."""
    stroked_pattern = re.compile(
        r"(LATIN (?:SMALL|CAPITAL) LETTER [A-Z]) WITH (?!SMALL LETTER).+"
    )
    base_letters = {}
    for letter in map(chr, chain(*LATIN_BLOCKS)):
        base = unicodedata.normalize("NFD", letter)[0]
        if name_match := stroked_pattern.fullmatch(unicodedata.name(base, "")):
            base = unicodedata.lookup(name_match[1])
        if base != letter and (base.isascii() or base in ASCII_EXPANSIONS):
            base_letters[letter] = base
    return base_letters


def fold_to_ascii(text: Column) -> Column:
    """Transliterate Latin letters, quotes and dashes to ASCII, leaving other scripts unchanged."""
    char_map = _build_base_letter_map() | PUNCTUATION_TO_ASCII
    folded = translate(text, "".join(char_map), "".join(char_map.values()))
    for character, replacement in ASCII_EXPANSIONS.items():
        folded = replace(folded, lit(character), lit(replacement))
    folded = regexp_replace(folded, LATIN_DIACRITICS_PATTERN, "")
    return when(octet_length(text) == length(text), text).otherwise(folded)


def clean_text(text: Column) -> Column:
    """Fold to ASCII, collapse Unicode whitespace to single spaces, and trim."""
    return trim(regexp_replace(fold_to_ascii(text), IRREGULAR_WHITESPACE_PATTERN, " "))


def to_snake_case(header: Column) -> Column:
    """Convert a header to snake case, e.g. ``Baby Count`` to ``baby_count``."""
    words = regexp_extract_all(lower(fold_to_ascii(header)), lit(r"[\p{L}\p{N}]+"), 0)
    return array_join(words, "_")
