"""Canonical JSON serialisation matching Python's ``json.dumps``, so equal values produce identical bytes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, to_json

# The JSON is ASCII, so non-ASCII placeholders can safely mask escapes that would confuse the regexes.
_ESCAPE_PLACEHOLDERS = {"\\\\": "¦", '\\"': "¨"}
_SEPARATOR_PATTERN = r'\G(?:"[^"]*+"|[^",:]++)*+[,:]'


def to_json_text(value: Column) -> Column:
    """Serialise a struct or array as ASCII JSON with lower-case escapes, null fields and a space after separators."""
    text = to_json(
        value,
        {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"},
    )
    for escape, placeholder in {**_ESCAPE_PLACEHOLDERS, "\x7f": "\\u007f"}.items():
        text = replace(text, lit(escape), lit(placeholder))
    for digit in "ABCDEF":
        text = regexp_replace(text, rf"{digit}(?<=\\u.{{1,4}})", digit.lower())
    text = regexp_replace(text, _SEPARATOR_PATTERN, "$0 ")
    for escape, placeholder in _ESCAPE_PLACEHOLDERS.items():
        text = replace(text, lit(placeholder), lit(escape))
    return coalesce(text, lit("null"))
