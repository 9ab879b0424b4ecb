"""Mending keys and values that come damaged or in several spellings.

Both operators decide on distinct keys or values with their row counts, which are far fewer than the
rows, and never on a sample. Their results are mappings that ``apply_mapping`` lays over the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrforge.functions.text import PAD_CHARS_RE, normalized_key

SOUND_KEY_RE = r"^[^@ \t\u00A0]+@[^@ \t\u00A0]+\z"


def repaired_keys(long: DataFrame) -> DataFrame:
    """Every normalized key that isn't an address, with the one address it can have come from.

    A sound key has one @ with text on both sides and no blank. Damage moves, doubles or drops only @
    and blanks, so a broken key belongs to the sound keys that are equal to it without them. ``repaired``
    is NULL if there is no such key, or several. ``rows`` counts the rows under the broken key.
    """
    keys = (long.groupBy(normalized_key("email").alias("email")).agg(F.count("*").alias("rows")).where("email IS NOT NULL")
            .select("email", "rows", F.col("email").rlike(SOUND_KEY_RE).alias("sound"),
                    F.regexp_replace("email", f"@|{PAD_CHARS_RE}", "").alias("letters")))
    sound = keys.where("sound").groupBy("letters").agg(F.count("*").alias("n"), F.min("email").alias("repaired")).where("n = 1")
    return keys.where("NOT sound").join(sound, "letters", "left").select("email", "repaired", "rows")


def standard_values(long: DataFrame) -> DataFrame:
    """Every entry that isn't written in the standard spelling of its value, with that spelling.

    Entries of an attribute are one value if they differ only in case and in spaces, tabs and no-break
    spaces. The spelling that most rows use once such blanks are tidied is the standard, of equally
    frequent ones the smallest. Returns attribute, entry, standard and rows.
    """
    tidy = F.regexp_replace(F.regexp_replace("entry", f"{PAD_CHARS_RE}+", " "), "^ | \\z", "")
    entries = (long.where(F.col("entry").isNotNull()).groupBy("attribute", "entry").agg(F.count("*").alias("rows"))
               .withColumn("tidy", tidy).withColumn("value", F.lower("tidy")))
    spellings = entries.groupBy("attribute", "value", "tidy").agg(F.sum("rows").alias("rows"))
    standard = spellings.groupBy("attribute", "value").agg(F.min(F.struct(-F.col("rows"), "tidy"))["tidy"].alias("standard"))
    return (entries.join(standard, ["attribute", "value"]).where("entry != standard")
            .select("attribute", "entry", "standard", "rows"))


def apply_mapping(rows: DataFrame, mapping: DataFrame, keys: list[str], old: str, new: str) -> DataFrame:
    """Replace ``old`` by the mapping's ``new`` where ``keys`` are in it and ``new`` isn't NULL."""
    return (rows.join(mapping.select(*keys, new), keys, "left")
            .select(*[F.coalesce(new, old).alias(old) if c == old else F.col(c) for c in rows.columns]))
