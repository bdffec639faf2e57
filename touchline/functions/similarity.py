"""Name similarity used for record linkage.

``score(a, b) = (m - d) / m`` where ``m`` is the longer length and ``d`` the Levenshtein
distance, both counted in characters. Names are compared as given: case, accents and spaces
all count. The score is NULL when either name is NULL or both are empty.

Everything here is a built-in Column expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names are linked when their score is strictly above this value.
DEFAULT_THRESHOLD = 0.5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def longer_length(a: str | Column, b: str | Column) -> Column:
    return F.greatest(F.length(_col(a)), F.length(_col(b)))


def name_similarity(a: str | Column, b: str | Column) -> Column:
    """The similarity score as a double; NULL for NULL input or two empty names."""
    m = longer_length(a, b)
    d = F.levenshtein(_col(a), _col(b))
    return F.try_divide((m - d).cast("double"), m.cast("double"))


def max_distance(m: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Largest distance that still scores above ``threshold`` for longer length ``m``.

    ``(m - d) / m > t`` holds exactly when ``d <= ceil(m * (1 - t)) - 1``.
    """
    return (F.ceil(m * F.lit(1.0 - threshold)) - 1).cast("int")


def bounded_distance(a: str | Column, b: str | Column, bound: Column) -> Column:
    """Levenshtein distance, or -1 once it exceeds ``bound``; stops early on far-apart names."""
    return F.call_function("levenshtein", _col(a), _col(b), bound)


def names_similar(a: str | Column, b: str | Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """True when score(a, b) > threshold; NULL when either name is NULL.

    Uses the bounded distance, so pairs that cannot reach the threshold cost little.
    """
    m = longer_length(a, b)
    d = bounded_distance(a, b, F.greatest(max_distance(m, threshold), F.lit(0)))
    return (m > 0) & (d >= 0) & (F.try_divide((m - d).cast("double"), m.cast("double")) > F.lit(threshold))
