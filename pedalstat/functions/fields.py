"""Splitting a CSV line of the extract dialect into its fields.

The dialect: comma separator, double quote, backslash escape, one record per
physical line. The split runs as JVM-side regular expressions (Java syntax)
and string functions, so no line ever enters Python. Lines without quotes or
backslashes take a plain split; the per-field unescaping of the others runs as
a higher-order function over the field array.

Rules:
- a comma separates fields only outside quotes; a quote toggles quoting
  anywhere, even mid-field;
- a wholly quoted field (or one that opens a quote and never closes it) loses
  its outer quotes, and inside it ``""`` or ``\\"`` give ``"`` and ``\\\\`` gives ``\\``;
- every other backslash vanishes; fields that are not wholly quoted keep their
  quotes;
- nothing is trimmed and an empty field is ``''``, never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its separating comma: runs of plain characters or
# quoted stretches, where a quoted stretch may hold backslash escapes and
# doubled quotes and may stay open to the end of the line.
FIELD_PATTERN = r',((?:[^",]++|"(?:[^"\\]++|\\["\\]?+|"")*+"?)*+)'

# A field that is one quoted stretch from start to end (closing quote optional).
QUOTED_FIELD_PATTERN = r'\A"((?:[^"\\]++|\\["\\]?+|"")*+)"?\z'

# Escapes inside a quoted field: a backslash with the quote or backslash it
# protects (or with nothing), and a doubled quote.
QUOTED_ESCAPE_PATTERN = r'\\(["\\]?)|"(")'


def unescape_field(raw: Column) -> Column:
    """Turn one raw field text into its value.

    Most fields are plain or simply quoted (``"Mill Lane, East"``); those take
    string operations only, and the escape-handling expressions run just for
    fields that hold escapes, doubled quotes or stray quotes.
    """
    no_backslash = ~raw.contains("\\")
    plain = no_backslash & ~raw.contains('"')
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    simply_quoted = (
        no_backslash
        & (F.length(raw) >= 2)
        & raw.startswith('"')
        & raw.endswith('"')
        & ~inner.contains('"')
    )
    return (
        F.when(plain, raw)
        .when(simply_quoted, inner)
        .when(
            raw.rlike(QUOTED_FIELD_PATTERN),
            F.regexp_replace(F.regexp_extract(raw, QUOTED_FIELD_PATTERN, 1), QUOTED_ESCAPE_PATTERN, "$1$2"),
        )
        .otherwise(F.replace(raw, F.lit("\\"), F.lit("")))
    )


def split_fields(line: Column) -> Column:
    """ARRAY<STRING> of the line's fields, in order. A null line gives null."""
    simple = F.split(line, ",", -1)
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    needs_parse = line.contains('"') | line.contains("\\")
    return F.when(needs_parse, F.transform(raw, unescape_field)).otherwise(simple)
