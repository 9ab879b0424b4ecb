"""Parsing delivered attribute files: CSV lines ``email,value,sourceid``.

A delivery is one file. Per delivery, a trailing carriage return is dropped
from every line and a byte-order mark from line 1. The separator is ';' when
line 1 holds ';' and no ',', else ','. Line 1 is a header, and skipped, when it
reads ``email,value,sourceid`` or ``email,entry,sourceid`` (any case) with that
separator. Blank lines are skipped. Fields may be double-quoted, with inner
quotes doubled; a quote opens a quoted field only at the start of a field.

Parsing is done with built-in regular expressions so it stays inside the JVM
and whole-stage code generation: one full-line pattern decides whether every
opened quote is closed, and ``regexp_extract_all`` cuts the fields.

Each remaining line gets a ``reason``: ``unbalanced_quote``, ``field_count``
(not exactly three fields), ``bad_sourceid`` (third field not empty and not an
optional minus and digits within BIGINT), or NULL when valid. Valid lines carry
the unquoted fields, empty fields as NULL; rejected lines carry NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADERS = ("email,value,sourceid", "email,entry,sourceid")
BOM = "\ufeff"


def _field_re(sep: str) -> str:
    # A quoted field (inner quotes doubled), an unquoted field that does not
    # start with a quote, or nothing. Possessive quantifiers keep the match
    # linear on long lines.
    return f'"(?:[^"]|"")*+"|[^"{sep}][^{sep}]*+|'


def _line_re(sep: str) -> str:
    f = _field_re(sep)
    return f"^(?:{f})(?:{sep}(?:{f}))*+\\z"


def _plain_re(sep: str) -> str:
    # Two fields without doubled quotes, then no source id or one that fits BIGINT.
    field = f'(?:"[^"]*+"|[^"{sep}]*+)'
    return f'^{field}{sep}{field}{sep}(?:-?[0-9]{{1,18}}|"-?[0-9]{{1,18}}")?\\r?\\z'


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing CR; on line 1 also drop a leading byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, f"^{BOM}", "")).otherwise(no_cr)


def separator(first_line: Column) -> Column:
    """';' when the cleaned first line holds ';' and no ',', else ','."""
    return F.when((F.instr(first_line, ";") > 0) & (F.instr(first_line, ",") == 0),
                  F.lit(";")).otherwise(F.lit(","))


def is_plainly_valid(line: Column, first_line: Column) -> Column:
    """True for raw lines that one cheap test shows to be valid; the few others need parsing to tell."""
    return F.when(separator(first_line) == ";", line.rlike(_plain_re(";"))).otherwise(line.rlike(_plain_re(",")))


def _by_sep(sep: Column, build) -> Column:
    """A per-separator literal (a pattern or header text), chosen per row."""
    return F.when(sep == ";", F.lit(build(";"))).otherwise(F.lit(build(",")))


def is_header(clean: Column, sep: Column) -> Column:
    """Line 1 reads email,value,sourceid or email,entry,sourceid (any case) with the separator."""
    folded = F.lower(clean)
    return (folded == _by_sep(sep, lambda s: HEADERS[0].replace(",", s))) | \
        (folded == _by_sep(sep, lambda s: HEADERS[1].replace(",", s)))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and undouble inner quotes; empty becomes NULL."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    text = F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def _without_marks(lines: DataFrame) -> DataFrame:
    """Lines with their text cleaned, their separator, and whether they are a header or blank."""
    keep = [c for c in lines.columns if c != "first_line"]
    first = clean_line(F.col("first_line"), F.lit(1))
    cleaned = lines.select(*keep, clean_line(F.col("line"), F.col("line_no")).alias("_clean"), separator(first).alias("_sep"))
    skipped = (F.col("_clean").isNull() | (F.col("_clean") == "")
               | ((F.col("line_no") == 1) & is_header(F.col("_clean"), F.col("_sep"))))
    return cleaned.select("*", skipped.alias("skipped"))


def parse_lines(lines: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """Parse lines of deliveries.

    ``lines`` needs ``delivery_id, line_no, line, first_line`` (the raw line 1
    of the same delivery) plus any delivery columns to carry along. Header and
    blank lines are removed, or with ``keep_skipped`` kept and flagged in a
    ``skipped`` column; every other line gets fields and a reason.

    The separator selects pattern values, not separate expression trees, so
    the generated code stays small; each costly step (cleaning, the grammar
    test, the split) is computed once per line in its own projection.
    """
    keep = [c for c in lines.columns if c != "first_line"]
    step2 = _without_marks(lines)
    if not keep_skipped:
        step2 = step2.where(~F.col("skipped"))
    line_re = _by_sep(F.col("_sep"), _line_re)
    field_re = _by_sep(F.col("_sep"), lambda s: f"{s}({_field_re(s)})")
    ok_quotes = (F.instr(F.col("_clean"), '"') == 0) | F.regexp_like(F.col("_clean"), line_re)
    step3 = step2.select("*", ok_quotes.alias("_balanced"))
    raw = F.when(F.col("_balanced") & ~F.col("skipped"),
                 F.regexp_extract_all(F.concat(F.col("_sep"), F.col("_clean")), field_re, F.lit(1)))
    step4 = step3.select("*", F.transform(raw, unquote).alias("_f"))
    third = F.col("_f")[2]
    good_source = third.isNull() | (third.rlike(r"^-?[0-9]+\z") & third.try_cast("bigint").isNotNull())
    reason = (F.when(F.col("skipped"), F.lit(None).cast("string"))
              .when(~F.col("_balanced"), F.lit("unbalanced_quote"))
              .when(F.size("_f") != 3, F.lit("field_count"))
              .when(~good_source, F.lit("bad_sourceid")))
    step5 = step4.select("*", reason.alias("reason"))
    valid = F.col("reason").isNull() & ~F.col("skipped")
    return step5.select(
        *keep, *(["skipped"] if keep_skipped else []),
        F.when(valid, F.col("_f")[0]).alias("email"),
        F.when(valid, F.col("_f")[1]).alias("entry"),
        F.when(valid, third.try_cast("bigint")).alias("sourceid_parsed"),
        "reason")


def _with_first_line(lines: DataFrame) -> DataFrame:
    firsts = lines.where(F.col("line_no") == 1).select("delivery_id", F.col("line").alias("first_line"))
    return lines.select("delivery_id", "line_no", "line").join(firsts, "delivery_id", "left").fillna("", "first_line")


def line_keys(lines: DataFrame) -> DataFrame:
    """Every delivered line as stored, with its first field as ``key``, however broken the rest is.

    The key is NULL on headers, on blank lines and where the first field itself can't be read.
    """
    pattern = _by_sep(F.col("_sep"), lambda s: f"^({_field_re(s)})(?:{s}|\\z)")
    first_field = F.call_function("regexp_extract", F.col("_clean"), pattern, F.lit(1))
    return _without_marks(_with_first_line(lines)).select(
        "delivery_id", "line_no", "line", F.when(~F.col("skipped"), unquote(first_field)).alias("key"))


def validate_lines(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of every delivery, parsed: one row per non-header, non-blank line.

    Line 1 of each delivery decides its separator; it is joined back by
    delivery id, the key both sides are already shuffled on, so the lines
    move once.
    """
    joined = _with_first_line(lines).join(deliveries.select("delivery_id", "attribute"), "delivery_id")
    parsed = parse_lines(joined)
    return parsed.select("delivery_id", "line_no", "attribute", "email", "entry",
                         F.col("sourceid_parsed").alias("sourceid"), "reason", "line")


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """The earliest delivery of each file name (by received_at, then delivery id)."""
    best = deliveries.groupBy("file_name").agg(F.min(F.struct(
        "received_at", "delivery_id", "attribute", "sourceid", "created_at")).alias("d"))
    return best.select("file_name", "d.delivery_id", "d.attribute", "d.sourceid",
                       "d.created_at", "d.received_at")


def redelivered_files(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Files delivered more than once, their first delivery, and whether copies match.

    Copies are identical when every line, taken with its number, occurs equally often in all of
    them; the lines of repeated files are counted, never joined to each other. A copy without
    lines equals only other copies without lines.
    """
    repeated = deliveries.groupBy("file_name").agg(
        F.count("*").alias("deliveries"), F.count_distinct("delivery_id").alias("_copies"),
        F.min(F.struct("received_at", "delivery_id")).alias("_first"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at")).where(F.col("deliveries") >= 2)
    copies = deliveries.select("delivery_id", "file_name").distinct().join(
        repeated.select("file_name", "_copies"), "file_name")
    per_copy = lines.join(copies, "delivery_id").groupBy(
        "file_name", "_copies", "line_no", "line", "delivery_id").agg(F.count("*").alias("n"))
    per_line = per_copy.groupBy("file_name", "_copies", "line_no", "line").agg(
        ((F.count("*") == F.col("_copies")) & (F.min("n") == F.max("n"))).alias("_same"))
    verdict = per_line.groupBy("file_name").agg(F.bool_and("_same").alias("_same"))
    return repeated.join(verdict, "file_name", "left").select(
        "file_name", F.col("deliveries").cast("bigint"),
        F.col("_first.delivery_id").alias("first_delivery_id"), "first_received_at",
        "last_received_at", F.coalesce("_same", F.lit(True)).alias("identical"))
