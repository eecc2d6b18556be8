"""Column expressions for the links-file text format ``ID: T1 T2 ...``.

Everything here is a built-in Spark expression, so parsing runs inside whole-stage
codegen on the executors; no row crosses into Python.

Format accepted (lenient form):

* the line is cut at its first colon; text after a second colon is ignored;
* the id is the text before the first colon (the whole line without one), with
  leading and trailing ASCII white space and control characters removed;
* targets are the pieces of the text after the first colon split on runs of ASCII
  white space;
* ids and targets are an optional ``+``/``-`` and ASCII digits (leading zeros
  allowed) within signed 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits: the only accepted number form.
INTEGER_TOKEN = r"^[+-]?[0-9]+$"
# Characters stripped around the id: ASCII control characters and space.
_EDGE_TRIM = r"^[\x00-\x20\x7F]+|[\x00-\x20\x7F]+$"
# A run of non-white-space characters (Java regex \s is ASCII white space).
_PIECE = r"\S+"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_text(line) -> Column:
    """Text of the id part: before the first colon, trimmed of white space and controls."""
    line = _as_column(line)
    return F.regexp_replace(F.get(F.split(line, ":"), 0), _EDGE_TRIM, "")


def target_pieces(line) -> Column:
    """Array of target pieces: the text between the first and second colon, split on white space."""
    line = _as_column(line)
    after = F.coalesce(F.get(F.split(line, ":"), 1), F.lit(""))
    return F.regexp_extract_all(after, F.lit(_PIECE), 0)


def strict_long(text) -> Column:
    """Parse an optional sign and ASCII digits as BIGINT; NULL for any other text or overflow."""
    text = _as_column(text)
    return F.when(text.rlike(INTEGER_TOKEN), text.try_cast("bigint"))


def parsed_link_line(line) -> Column:
    """Struct ``(id, outlinks, ok)`` for one links-file line.

    ``ok`` is false for a line that the lenient form does not accept: blank, no id,
    other characters or a number beyond 64 bits.
    """
    line = _as_column(line)
    pid = strict_long(id_text(line))
    targets = F.transform(target_pieces(line), lambda p: strict_long(p))
    ok = pid.isNotNull() & ~F.exists(targets, lambda t: t.isNull())
    return F.struct(pid.alias("id"), targets.alias("outlinks"), ok.alias("ok"))


def fail_unless(ok: Column, message: Column) -> Column:
    """A predicate that is true when ``ok`` holds and otherwise fails the job with ``message``.

    Used in ``where`` so that a check can never be pruned away with an unused column.
    """
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))


def outlinks_from_text(text) -> Column:
    """Target ids of a crawl's space-separated outlinks text (empty list for empty or NULL text)."""
    text = _as_column(text)
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PIECE), 0)
    return F.transform(pieces, lambda p: strict_long(p))


def outlinks_text_ok(text) -> Column:
    """True when every white-space separated token is a sign-and-digits number within 64 bits."""
    parsed = outlinks_from_text(text)
    return ~F.exists(parsed, lambda t: t.isNull())


def plain_link_line(id_col, outlinks_col) -> Column:
    """The plain links-file form ``id:`` followed by `` target`` for every target."""
    id_col = _as_column(id_col)
    outlinks_col = _as_column(outlinks_col)
    tail = F.array_join(F.transform(outlinks_col, lambda t: F.concat(F.lit(" "), t.cast("string"))), "")
    return F.concat(id_col.cast("string"), F.lit(":"), tail)
