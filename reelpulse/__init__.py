"""reelpulse: Spark jobs for movie-rating tables and social-post feeds.

Batch jobs analyse a movie catalogue and its ratings (genre filters, genre
means, top-rated lists).  Feed jobs turn raw JSON post messages into posts,
count them per language and time window, find the leading hashtags and gate
posts by language switches typed into a control stream.  Every feed job has
a table form (for backfills and tests) and, where it makes sense, a
Structured Streaming form.
"""

__version__ = "0.1.0"
