"""Normalisation of names and titles, so that spelling variants compare equal.

Spark has no Unicode normalisation, and a Python UDF would serialise every title out of the JVM.
Canonical decomposition is therefore implemented with ``translate`` and a mapping derived from the
Unicode database.
"""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    floor,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    when,
)

# Hangul syllables decompose arithmetically into an initial consonant, a vowel and an optional final consonant.
_FIRST_SYLLABLE, _LAST_SYLLABLE = 0xAC00, 0xD7A3
_HANGUL_INITIALS = [chr(code) for code in range(0x1100, 0x1113)]
_HANGUL_VOWELS = [chr(code) for code in range(0x1161, 0x1176)]
_HANGUL_FINALS = ["", *(chr(code) for code in range(0x11A8, 0x11C3))]


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return all characters that decompose into one base character plus combining marks, and their bases."""
    bases = {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        parts = unicodedata.normalize("NFD", character)
        base = "".join(
            part for part in parts if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character:
            bases[character] = base
    return "".join(bases), "".join(bases.values())


def _decompose_hangul(text: Column) -> Column:
    def get_jamo(jamo: list[str], index: Column) -> Column:
        return get(
            split(lit(",".join(jamo)), ","), floor(index).cast("int") % len(jamo)
        )

    def decompose_syllable(character: Column) -> Column:
        offset = F.ascii(character) - _FIRST_SYLLABLE
        initial = get_jamo(
            _HANGUL_INITIALS, offset / (len(_HANGUL_VOWELS) * len(_HANGUL_FINALS))
        )
        jamo = concat(
            initial,
            get_jamo(_HANGUL_VOWELS, offset / len(_HANGUL_FINALS)),
            get_jamo(_HANGUL_FINALS, offset),
        )
        return when(
            offset.between(0, _LAST_SYLLABLE - _FIRST_SYLLABLE), jamo
        ).otherwise(character)

    decomposed = array_join(transform(split(text, ""), decompose_syllable), "")
    return when(text.rlike(r"\p{InHangulSyllables}"), decomposed).otherwise(text)


def strip_accents(text: Column) -> Column:
    """Decompose ``text`` canonically and drop its combining marks."""
    return regexp_replace(
        translate(_decompose_hangul(text), *_build_accent_mapping()), r"\p{M}+", ""
    )


def fold_case_and_accents(text: Column) -> Column:
    """Build a case- and accent-insensitive key that preserves whitespace and punctuation."""
    return translate(lower(strip_accents(text)), "ς", "σ")


def fold(text: Column) -> Column:
    """Strip accents, convert to lower case, collapse whitespace, and trim."""
    return trim(regexp_replace(lower(strip_accents(text)), r"(?U)\s+", " "))
