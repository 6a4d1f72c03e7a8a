"""Trimming, case conversion and normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    btrim,
    coalesce,
    concat,
    initcap,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    substr,
    substring,
    translate,
    when,
)

from sheetfold.functions.wide import string_array_literal

# Cell values treated as missing. Matching is exact because 'Na' and 'Null' are valid surnames.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_WORD = r"[^\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\p{Z}]+"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def is_present(cell: Column) -> Column:
    """Check that a cell is neither null nor a missing-value token."""
    return cell.isNotNull() & ~array_contains(
        string_array_literal(MISSING_TOKENS), cell
    )


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's default ``trim`` removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """Split text on whitespace into an array of words."""
    return regexp_extract_all(text, lit(_WORD), 0)


def capitalize(text: Column) -> Column:
    """Title-case the first character and lowercase the rest: 'mary ANN' -> 'Mary ann'.

    The whole string is lowercased before slicing, because the form of a Greek sigma depends on what
    precedes it and because lowercasing can expand one character into two.
    """
    first_char = substring(text, 1, 1)
    return concat(
        initcap(first_char), substr(lower(text), length(lower(first_char)) + 1)
    )


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Join first and last name with a space. Nulls are treated as empty; the space is always kept."""
    return concat(coalesce(first, lit("")), lit(" "), coalesce(last, lit("")))


def build_composite_key(*parts: Column | str) -> Column:
    """Build a composite key from nullable strings, length-prefixing each to avoid collisions."""
    prefixed = [
        concat(octet_length(part).cast("string"), lit(":"), part) for part in parts
    ]
    return concat(*[coalesce(part, lit("-")) for part in prefixed])


def fold_text(text: Column) -> Column:
    """Lowercase and trim text, collapsing internal whitespace to single spaces."""
    return array_join(words(lower(text)), " ")


def normalize_header(header: Column) -> Column:
    """Return a header's ASCII letters and digits in lowercase, or null if it has none."""
    return null_if_empty(lower(regexp_replace(header, "[^A-Za-z0-9]", "")))


def fold_order_id(order_id: Column) -> Column:
    """Normalize data-entry variations in an ID: trim, uppercase ASCII and strip leading zeros."""
    upper = translate(strip(order_id), _LOWER, _LOWER.upper())
    return null_if_empty(ltrim(upper, lit("0")))


def has_digit(text: Column | str) -> Column:
    """Check for an ASCII digit, which distinguishes real IDs from placeholders like 'none' or '-'."""
    return regexp_like(text, lit("[0-9]"))


def normalize_phone(phone: Column) -> Column:
    """Return the digits of a phone number, or null unless there are exactly ten."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) == 10, digits)
