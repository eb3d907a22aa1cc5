"""Cleaning and tokenising review text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    transform,
    typeof,
    when,
)

from reeltide.markers import NO_TEXT

# Characters with the Unicode White_Space property, as a string and as a regex.
_WIDE_SPACE_CODE_POINTS = (
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, _WIDE_SPACE_CODE_POINTS))
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Character classes for the three writing systems: Hangul syllables, Hangul jamo and Latin.
HANGUL_SYLLABLE_PATTERN = "[가-힣]"
JAMO_PATTERN = "[ㄱ-ㅣ]"
LATIN_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"

# A word is a run of letters from one writing system. The other tokens are runs of digits, runs of
# ASCII punctuation, and any other single visible character.
_WORD_PATTERN = (
    f"{HANGUL_SYLLABLE_PATTERN}+|{JAMO_PATTERN}+|{LATIN_PATTERN}+(?:'[A-Za-z]+)?"
)
_TOKEN_PATTERN = _WORD_PATTERN + r"|[0-9]+|\p{Punct}+|[^\x00-\x20\p{Z}]"


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def coalesce_placeholder(text: Column, placeholder: str) -> Column:
    """Replace null text with ``placeholder``. Empty strings are left unchanged."""
    return coalesce(text, lit(placeholder))


def text_or_empty(value: Column) -> Column:
    """Return string values unchanged, and an empty string for nulls and other types."""
    text = when(typeof(value).startswith("string"), value.cast("string"))
    return coalesce_placeholder(text, "")


def extract_tokens(text: Column) -> Column:
    """Extract tokens in order, preserving case: ``연기가good!!`` gives ``연기가``, ``good`` and ``!!``."""
    return regexp_extract_all(text_or_empty(text), lit(_TOKEN_PATTERN), 0)


def extract_words(text: Column) -> Column:
    """Extract lower-cased Hangul and Latin words in order. ``NO_TEXT`` gives an empty array."""
    content = when(text != NO_TEXT, text).otherwise("")
    return transform(
        regexp_extract_all(content, lit(_WORD_PATTERN), 0), lambda word: lower(word)
    )


def extract_distinct_words(text: Column) -> Column:
    """Extract the distinct words in the text."""
    return array_distinct(extract_words(text))


def detect_writing_system(text: Column) -> Column:
    """Classify the text's writing system as ``hangul``, ``latin``, ``mixed`` or ``none``."""
    has_hangul = text.rlike(f"{HANGUL_SYLLABLE_PATTERN}|{JAMO_PATTERN}")
    has_latin = text.rlike(LATIN_PATTERN)
    return (
        when(text == NO_TEXT, "none")
        .when(has_latin, when(has_hangul, "mixed").otherwise("latin"))
        .when(has_hangul, "hangul")
        .otherwise("none")
    )
