"""Column expressions. All of them stay inside the JVM (no Python UDFs)."""

from driftwatch.functions.naming import tag_var_name
from driftwatch.functions.templates import (
    PLACEHOLDER,
    html_escape,
    placeholder_names,
    render_template,
    replace_each,
    template_problem,
)
from driftwatch.functions.toml_text import toml_comment, toml_string

__all__ = [
    "PLACEHOLDER",
    "html_escape",
    "placeholder_names",
    "render_template",
    "replace_each",
    "tag_var_name",
    "template_problem",
    "toml_comment",
    "toml_string",
]
