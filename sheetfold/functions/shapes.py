"""Format detection and pattern profiling for cell values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, translate, when

# Each pattern must match the entire value. The patterns are mutually exclusive.
SHAPES = {
    "date": (
        "[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    ),
    "phone": "[ ()-]*+(?:[0-9][ ()-]*+){10}",
    "email": "[^@]++@[^@]++",
    "zip": "[0-9]{5}",
}


def named_shape(value: Column) -> Column:
    """Return the name of the ``SHAPES`` pattern that matches the value, or null if none does."""
    matches = [
        when(value.rlike(rf"\A(?:{pattern})\z"), name)
        for name, pattern in SHAPES.items()
    ]
    return coalesce(*matches)


def outline(value: Column) -> Column:
    """Return a format mask with each digit as '9' and each run of words as 'a': 'DX-100' -> 'a-999'."""
    words_masked = regexp_replace(value, r"\p{L}(?:[\p{L}\p{M} ']*[\p{L}\p{M}])?", "a")
    return translate(words_masked, "012345678", "999999999")
