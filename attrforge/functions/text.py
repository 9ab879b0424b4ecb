"""Column expressions for cleaning keys and values.

Every helper takes a column name or a ``Column`` and returns a ``Column`` built
only from Spark built-ins, so Catalyst can fold, push down and code-generate
them. All of them return NULL for a NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Placeholder texts that stand for a missing value, compared after trimming
# spaces and lower-casing; any text starting with SENTINEL_PREFIX is one too.
SENTINEL_TEXTS = ("", "null", "value", "n/a", "unknown")
SENTINEL_PREFIX = "value_"

# The key under which sources file people without an address.
NO_PERSON = "noemail@none.invalid"

# Characters stripped from the ends of a key when grouping its spellings:
# space, tab and no-break space.
PAD_CHARS_RE = "[ \\t\\u00A0]"

# Whitespace that makes a key malformed when it appears inside it.
INNER_SPACE_RE = "[\\s\\u00A0]"

# A usable e-mail key: one '@', text before it, and after it a dot that is
# neither the first nor the last character of the domain.
EMAIL_SHAPE_RE = r"^[^@]+@[^@]+\.[^@]+\z"


def col(c: ColumnLike) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Strip U+0020 from both ends; tabs and no-break spaces stay."""
    return F.trim(col(c))


def pad_or_cut(c: ColumnLike, width: int = 3, fill: str = "0") -> Column:
    """Left-pad with ``fill`` to ``width`` characters, or keep the first ``width``."""
    return F.lpad(col(c), width, fill)


def normalized_key(c: ColumnLike) -> Column:
    """The shared key normalizer: Unicode lower-case, then strip spaces."""
    return F.trim(F.lower(col(c)))


def key_without_padding(c: ColumnLike) -> Column:
    """Lower-case and strip spaces, tabs and no-break spaces from both ends."""
    return F.regexp_replace(F.lower(col(c)), f"^{PAD_CHARS_RE}+|{PAD_CHARS_RE}+\\z", "")


def upper_initial(c: ColumnLike) -> Column:
    """First character, upper-cased; '' stays ''."""
    return F.upper(F.substring(col(c), 1, 1))


def recode_whole(c: ColumnLike, mapping: dict[str, str]) -> Column:
    """Replace cells equal to a mapping key by its value; other cells pass."""
    c = col(c)
    out = None
    for old, new in mapping.items():
        out = (F.when(c == old, F.lit(new)) if out is None
               else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)


def is_sentinel(c: ColumnLike) -> Column:
    """True for NULL and for placeholder texts such as 'NULL', 'n/a', 'value_3'."""
    c = col(c)
    folded = F.lower(F.trim(c))
    return (c.isNull()
            | folded.isin(*SENTINEL_TEXTS)
            | folded.startswith(SENTINEL_PREFIX))


def is_padded(c: ColumnLike) -> Column:
    """Starts or ends with a space, tab or no-break space."""
    return col(c).rlike(f"^{PAD_CHARS_RE}|{PAD_CHARS_RE}\\z")


def has_upper(c: ColumnLike) -> Column:
    """Holds an upper-case letter (any script)."""
    return col(c).rlike("\\p{Lu}")


def is_well_formed_email(c: ColumnLike) -> Column:
    """Shape test on the trimmed, lower-cased key (see EMAIL_SHAPE_RE)."""
    k = normalized_key(c)
    return ~k.rlike(INNER_SPACE_RE) & k.rlike(EMAIL_SHAPE_RE)


def is_header_key(c: ColumnLike) -> Column:
    """A leaked CSV header: the key reads 'email' once trimmed and lower-cased."""
    return normalized_key(c) == "email"
