"""Template placeholders: validation, rendering and sequential literal replacement.

A placeholder is ``{{``, optional ASCII whitespace, a name of ``A-Z a-z 0-9 _ -``,
optional whitespace and ``}}``. Rendering is a single left-to-right pass: placeholders
inside substituted values stay as text, and an unknown name renders as nothing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as in the WHATWG/Rust definition: tab, LF, FF, CR and space.
PLACEHOLDER = r"\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}"

# HTML escapes applied to substituted values by default, ``&`` first so the
# ampersands of the other escapes are not escaped again.
HTML_ESCAPES = [
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#x27;"),
    ("`", "&#x60;"),
    ("=", "&#x3D;"),
]

# Placeholder names that the template language reserves for block helpers.
RESERVED_NAMES = ["this", "else"]


def placeholder_names(template: Column) -> Column:
    """Names of all placeholders in ``template``, left to right, repeats kept."""
    return F.regexp_extract_all(template, F.lit(PLACEHOLDER), 1)


def template_problem(template: Column) -> Column:
    """Why ``template`` cannot be rendered, or null when it is a valid template.

    Invalid are: triple braces ``{{{``, an escaped ``\\{{``, a placeholder named
    ``this`` or ``else``, and any ``{{`` left over once all placeholders are removed
    (block helpers, comments, unclosed or malformed placeholders).
    """
    names = placeholder_names(template)
    leftover = F.regexp_replace(template, PLACEHOLDER, "")
    return (
        F.when(template.contains("{{{"), F.lit("triple-brace placeholder '{{{'"))
        .when(template.contains("\\{{"), F.lit("escaped placeholder '\\{{'"))
        .when(
            F.exists(names, lambda n: n.isin(*RESERVED_NAMES)),
            F.lit("reserved placeholder name 'this' or 'else'"),
        )
        .when(leftover.contains("{{"), F.lit("unsupported or unclosed '{{'"))
    )


def html_escape(value: Column) -> Column:
    out = value
    for raw, escaped in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def render_template(template: Column, variables: Column, escape: bool = True) -> Column:
    """Substitute ``variables`` (a ``map<string,string>``, may be null) into ``template``.

    The template is split on placeholders; the literal pieces and the looked-up values
    are interleaved back together, so the pass is single and left to right.
    """
    pieces = F.split(template, PLACEHOLDER, -1)
    names = placeholder_names(template)

    def lookup(name: Column) -> Column:
        value = F.coalesce(F.try_element_at(variables, name), F.lit(""))
        return html_escape(value) if escape else value

    values = F.concat(F.transform(names, lookup), F.array(F.lit("")))
    return F.array_join(F.zip_with(pieces, values, lambda p, v: F.concat(p, v)), "")


def replace_each(text: Column, pairs: Column) -> Column:
    """Fold literal replace-all over ``pairs`` (``array<struct<needle,repl>>``) in order.

    Each step works on the previous step's output and scans left to right without
    overlaps, like ``str.replace``. A null or empty ``pairs`` leaves ``text`` unchanged.
    """
    folded = F.aggregate(pairs, text, lambda acc, p: F.replace(acc, p["needle"], p["repl"]))
    return F.when(pairs.isNull(), text).otherwise(folded)
