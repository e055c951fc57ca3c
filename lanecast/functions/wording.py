"""String templates rendered from a row's column values."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fill_template_sql(template: str) -> str:
    """Build SQL for :func:`fill_template`."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(sql_literal(literal))
        if column:
            parts.append(f"string({column})")
    return f"concat({', '.join(parts)})"


def fill_template(template: str) -> Column:
    """Replace each ``{column}`` in ``template`` with its value; null if any value is null."""
    return F.expr(fill_template_sql(template))
