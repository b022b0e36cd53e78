"""Fixed schemas of the inputs and records.  Nothing is ever inferred."""

from pyspark.sql import types as T

# Raw catalogue row, as stored or as read from a catalogue CSV file.
MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

# One rating event.  The rater and time columns are kept as text so that junk
# in them can never fail a read.
RATINGS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.StringType()),
])

# A raw feed message or control line with its arrival offset and time.
MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# A post extracted from a message.
POSTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("language", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

# One (language, flag) pair of a control line.
CONTROL_PAIRS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
])
