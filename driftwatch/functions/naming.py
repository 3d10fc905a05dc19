"""The naming rule that turns a tag's display name into its variable name."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_var_name(name: Column) -> Column:
    """``Home Lab`` -> ``home_lab_tag_id``.

    Code point by code point: ASCII letters are lower-cased, ASCII digits kept, anything
    else (blank, punctuation, non-ASCII letters, emoji) becomes one ``_``. One trailing
    ``_`` is dropped, then ``_tag_id`` is appended.

    The replacement runs before lower-casing: ``lower`` would fold the Kelvin sign into
    an ASCII ``k``. Java regex classes match whole code points, so an emoji (two UTF-16
    units) becomes a single ``_``. After the first step only ``[a-z0-9_]`` remains, so
    ``_$`` can only match at the very end.
    """
    ascii_only = F.regexp_replace(name, r"[^A-Za-z0-9]", "_")
    trimmed = F.regexp_replace(F.lower(ascii_only), r"_$", "")
    return F.concat(trimmed, F.lit("_tag_id"))
