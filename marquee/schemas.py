"""Record layouts used across the library."""

from __future__ import annotations

# The nine text fields of a Movie record, in record order, after its id `mid`.
MOVIE_TEXT_FIELDS = [
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
]
MOVIE_COLUMNS = ["mid"] + MOVIE_TEXT_FIELDS
RATING_COLUMNS = ["uid", "mid", "score", "timestamp"]
TAG_COLUMNS = ["uid", "mid", "tag", "timestamp"]

# A genre token that marks an empty genre list in the catalog files.
NO_GENRES = "(no genres listed)"

# Wide-column layout of the MovieDB table: family -> qualifiers, row key = mid.
MOVIE_CELL_FAMILIES = {
    "info": ["_id", "mid", "name", "genres", "issue", "language", "shoot"],
    "people": ["actors", "directors"],
    "extra": ["timelong", "descri"],
}

# Columns decoded from the author table `cora`: (family, qualifier) pairs.
AUTHOR_CELL_COLUMNS = [
    ("author", "name"),
    ("author", "age"),
    ("author", "institution"),
    ("paper", "title"),
    ("paper", "conference"),
]

CELL_KEY = ["rowkey", "family", "qualifier"]
