"""Text renderings of records, one line per record, nothing escaped."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def movie_line(name: Column, genres: Column) -> Column:
    """``Movie{name='N', genres=[A, B]}``."""
    return F.format_string("Movie{name='%s', genres=[%s]}", name, F.array_join(genres, ", "))


def post_line(language: Column, text: Column, tags: Column) -> Column:
    """``Tweet{language='L', text='T', tags=[a, b]}``."""
    return F.format_string("Tweet{language='%s', text='%s', tags=[%s]}",
                           language, text, F.array_join(tags, ", "))


def tuple_line(*cols: Column) -> Column:
    """``(a,b)``."""
    return F.concat(F.lit("("), F.concat_ws(",", *[c.cast("string") for c in cols]), F.lit(")"))
