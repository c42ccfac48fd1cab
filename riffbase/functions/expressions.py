"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions``, so they run inside the
JVM under whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pitch-class names for the integer keys 0..11 of the catalogue API.
PITCH_CLASS_NAMES = ["C", "Db", "D", "Eb", "E", "F", "F#", "G", "Ab", "A", "Bb", "B"]

# Key labels in circle-of-fifths order, the order of the key profile charts.
CIRCLE_OF_FIFTHS = ["C", "G", "D", "A", "E", "B", "F#", "Db", "Ab", "Eb", "Bb", "F"]

# Listing names that are link debris, not bands; compared before lower-casing.
JUNK_NAMES = ["ISBN", "Wikipedia:Citation needed"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_genre(genre: Column | str) -> Column:
    """``avant-garde_metal`` -> ``Avant-Garde Metal``.

    Underscores become spaces, then each word is title-cased at Unicode word
    boundaries (hyphens start a word) and the rest lower-cased. ``initcap``
    under the ``UNICODE`` collation splits words that way; the result goes back
    to binary collation so it groups and joins like any other string.
    """
    spaced = F.regexp_replace(_col(genre), "_", " ")
    return F.collate(F.initcap(F.collate(spaced, "UNICODE")), "UTF8_BINARY")


def cut_from(text: Column | str, bracket: str) -> Column:
    """Remove everything from the first ``bracket`` on, with the whitespace
    (Unicode, including no-break spaces) just before it."""
    return F.regexp_replace(_col(text), "(?sU)\\s*\\" + bracket + ".*", "")


def strip_footnote(text: Column | str) -> Column:
    """``Brønn&nbsp;[2]`` -> ``Brønn``; used on wikitable cells."""
    return cut_from(text, "[")


def strip_qualifier(text: Column | str) -> Column:
    """``Ashfall (band)`` -> ``Ashfall``; used on link titles."""
    return cut_from(text, "(")


def genre_from_path(path: Column | str) -> Column:
    """Text between the first ``of_`` and the last ``_bands`` of a list path,
    or null when the path has no such part."""
    return F.nullif(F.regexp_extract(_col(path), r"of_(.+)_bands", 1), F.lit(""))


def key_label(pitch_class: Column | str) -> Column:
    """Integer pitch class -> label; values outside 0..11 keep their number."""
    k = _col(pitch_class)
    names = F.array(*[F.lit(n) for n in PITCH_CLASS_NAMES])
    named = F.when(k.between(0, 11), F.get(names, k))
    return F.coalesce(named, k.cast("string"))


def key_rank(label: Column | str) -> Column:
    """1..12 for a label's place in the circle of fifths, 13 for any other."""
    order = F.array(*[F.lit(n) for n in CIRCLE_OF_FIFTHS])
    pos = F.array_position(order, _col(label)).cast("int")
    return F.when(pos > 0, pos).otherwise(F.lit(13))


def complete_release_date(text: Column | str, precision: Column | str) -> Column:
    """Landed release date of ``year``, ``month`` or ``day`` precision -> date.

    The text is padded to a full ``yyyy-MM-dd`` and parsed strictly; other
    precisions, impossible dates and year 0000 give null.
    """
    t, p = _col(text), _col(precision)
    full = (
        F.when(p == "year", F.concat(t, F.lit("-01-01")))
        .when(p == "month", F.concat(t, F.lit("-01")))
        .when(p == "day", t)
    )
    parsed = F.try_to_date(full, "yyyy-MM-dd")
    return F.when(F.year(parsed) >= 1, parsed)


def mode_label(mode: Column | str) -> Column:
    m = _col(mode)
    return F.when(m == 0, F.lit("minor")).when(m.isNotNull(), F.lit("major"))


def signed_for_minor(value: Column, mode: Column | str) -> Column:
    """Negate ``value`` for minor-mode rows (mode 0)."""
    m = _col(mode)
    return F.when(m == 0, -value).otherwise(value)


def shown_within(value: Column | str, limit: float) -> Column:
    """``value`` where ``-limit <= value <= limit``, else null: values outside a
    chart's range are hidden, not clipped."""
    v = _col(value)
    return F.when(v.between(-limit, limit), v)


def not_junk(name: Column | str, junk: list[str] | None = None) -> Column:
    """True unless ``name`` is one of the junk names; null names are kept."""
    n = _col(name)
    return n.isNull() | ~n.isin(*(JUNK_NAMES if junk is None else junk))


def params_map(pairs: list[tuple[str, Column | str]]) -> Column:
    """A ``map<string,string>`` column of request parameters."""
    if not pairs:
        return F.create_map().cast("map<string,string>")
    flat: list[Column] = []
    for k, v in pairs:
        flat += [F.lit(k), v if isinstance(v, Column) else F.lit(v)]
    return F.create_map(*flat)
