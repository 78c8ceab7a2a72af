"""Text templates filled from columns without any string re-parsing of data."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def template_parts(template: str) -> list[tuple[str, str]]:
    """Split a ``{name}`` template into ("text", literal) and ("field", name) parts."""
    parts: list[tuple[str, str]] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(("text", template[pos:m.start()]))
        parts.append(("field", m.group(1)))
        pos = m.end()
    if pos < len(template):
        parts.append(("text", template[pos:]))
    return parts


def fill_template(template: str, **fields: Column) -> Column:
    """Concatenate a template's literal text with column values, verbatim.

    Values are inserted once, as they are; text inside a value that looks like
    a placeholder is never expanded.
    """
    pieces = []
    for kind, value in template_parts(template):
        if kind == "text":
            pieces.append(F.lit(value))
        elif value in fields:
            pieces.append(fields[value])
        else:
            raise KeyError(f"template field {{{value}}} has no column")
    return F.concat(*pieces) if pieces else F.lit("")
