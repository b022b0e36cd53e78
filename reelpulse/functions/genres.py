"""Genre-string expressions.

A genre string holds genre names joined by a pipe.  Splitting follows the
usual Java rule: trailing empty tokens are dropped, inner ones kept, so
``'Drama||'`` gives ``['Drama']``, ``'|Drama'`` gives ``['', 'Drama']``, a
string of only pipes gives ``[]`` and the empty string gives ``['']``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PIPE = "|"


def genre_list(genres: Column) -> Column:
    """Ordered genre tokens, trailing empty tokens dropped, nothing trimmed."""
    stripped = F.regexp_replace(genres, r"\|+\z", "")
    empty = F.array().cast("array<string>")
    return (F.when(genres.isNull(), F.lit(None).cast("array<string>"))
            .when(genres == "", F.array(F.lit("")))
            .when(stripped == "", empty)
            .otherwise(F.split(stripped, r"\|", -1)))


def genre_set(genres: Column) -> Column:
    """Distinct genres sorted in binary string order."""
    return F.array_sort(F.array_distinct(genre_list(genres)))


def first_genre(genres: Column) -> Column:
    """Raw text before the first pipe (all of it if there is none)."""
    return F.substring_index(genres, PIPE, 1)
