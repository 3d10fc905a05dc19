"""TOML text encoding as Column expressions, so documents are built in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# TOML basic-string short escapes; every other control character uses \\uXXXX.
_SHORT_ESCAPES = {0x08: "\\b", 0x09: "\\t", 0x0A: "\\n", 0x0C: "\\f", 0x0D: "\\r"}
_CONTROL_CODES = list(range(0x00, 0x20)) + [0x7F]


def toml_string(value: Column) -> Column:
    """A TOML basic string (double-quoted) that parses back to exactly ``value``."""
    out = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    for code in _CONTROL_CODES:
        escaped = _SHORT_ESCAPES.get(code, "\\u%04X" % code)
        out = F.replace(out, F.lit(chr(code)), F.lit(escaped))
    return F.concat(F.lit('"'), out, F.lit('"'))


def toml_comment(text: Column) -> Column:
    """``# text`` with control characters (tab included) blanked to spaces."""
    return F.concat(F.lit("# "), F.regexp_replace(text, r"[\x00-\x1F\x7F]", " "))
