"""Sort keys expressed as plain columns, to be sorted ascending with nulls first.

Unlike ``Column.desc()``, these keys can be packed into a struct and compared, which lets
:mod:`candlework.operators.ordered` split an oversized group at any point in its sort order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lowest_first(name: str) -> list[Column]:
    """Return sort keys that order a column ascending, nulls last."""
    return [F.isnull(name), F.col(name)]


def highest_first(name: str) -> list[Column]:
    """Return sort keys that order a numeric column descending, nulls last."""
    return [F.isnull(name), -F.col(name)]
