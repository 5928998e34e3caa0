"""The fourteen activity-time layouts and strict parsing against them.

A text matches a layout when the whole text has exactly the layout's shape (four-digit
year, two-digit month, day, hour, minute and second, three-digit millis, ``Z`` as a sign
and four digits, quoted letters literal) and names a real date and time. The shapes are
mutually exclusive, so a text matches at most one layout. Text without an offset, or
with a literal ``Z``, is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The fourteen layouts, in their numbered order (1 to 14).
LAYOUTS = [
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "yyyy-MM-dd'T'HH:mm:ssZ",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "yyyy-MM-dd'T'HH:mm:ss.SSSZ",
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "MM/dd/yyyy'T'HH:mm:ss.SSS'Z'",
    "MM/dd/yyyy'T'HH:mm:ss.SSSZ",
    "MM/dd/yyyy'T'HH:mm:ss.SSS",
    "MM/dd/yyyy'T'HH:mm:ssZ",
    "MM/dd/yyyy'T'HH:mm:ss",
    "yyyy:MM:dd HH:mm:ss",
    "yyyyMMdd",
]

_TOKEN_REGEX = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}", "HH": "[0-9]{2}",
                "mm": "[0-9]{2}", "ss": "[0-9]{2}", "SSS": "[0-9]{3}", "Z": "[+-][0-9]{4}"}


def layout_regex(layout: str) -> str:
    """Whole-text regular expression for a layout's shape."""
    out, i = [], 0
    while i < len(layout):
        ch = layout[i]
        if ch == "'":
            j = layout.index("'", i + 1)
            out.append(_escape(layout[i + 1:j]))
            i = j + 1
            continue
        for tok in ("yyyy", "SSS", "MM", "dd", "HH", "mm", "ss", "Z"):
            if layout.startswith(tok, i):
                out.append(_TOKEN_REGEX[tok])
                i += len(tok)
                break
        else:
            out.append(_escape(ch))
            i += 1
    return "^" + "".join(out) + r"\z"


def _escape(s: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in s)


def has_offset(layout: str) -> bool:
    return layout.endswith("Z") and not layout.endswith("'Z'")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse_one(text: Column, layout: str) -> Column:
    # Layouts without an explicit offset are anchored to UTC by appending one, so the
    # result never depends on the session time zone.
    if has_offset(layout):
        return F.try_to_timestamp(text, F.lit(layout))
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(layout + "Z"))


_TOKEN_WIDTH = {"yyyy": 4, "SSS": 3, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2, "Z": 5}


def layout_length(layout: str) -> int:
    """Number of characters every text of the layout has."""
    n, i = 0, 0
    while i < len(layout):
        if layout[i] == "'":
            j = layout.index("'", i + 1)
            n += j - i - 1
            i = j + 1
            continue
        for tok in ("yyyy", "SSS", "MM", "dd", "HH", "mm", "ss", "Z"):
            if layout.startswith(tok, i):
                n += _TOKEN_WIDTH[tok]
                i += len(tok)
                break
        else:
            n += 1
            i += 1
    return n


# Order in which shapes are tested: the feed's common layouts first. The shapes are
# mutually exclusive, so the order changes speed only, never the result.
CHECK_ORDER = [4, 1, 3, 5, 2, 6, 14, 13, 7, 8, 9, 10, 11, 12]


def _shape_test(t: Column, no: int) -> Column:
    layout = LAYOUTS[no - 1]
    return (F.length(t) == F.lit(layout_length(layout))) & t.rlike(layout_regex(layout))


def _matched(text: Column | str) -> Column:
    """A struct (no, t): the layout whose shape the text has and the instant it names.

    One CASE over the layouts: a length test, then the anchored regex, then a single
    parse with the matching layout, so each value costs at most one parse however the
    expression is copied by the optimizer.
    """
    t = _c(text)
    expr = None
    for no in CHECK_ORDER:
        hit = F.struct(F.lit(no).alias("no"), _parse_one(t, LAYOUTS[no - 1]).alias("t"))
        expr = F.when(_shape_test(t, no), hit) if expr is None else expr.when(_shape_test(t, no), hit)
    return expr


def layout_number(text: Column | str) -> Column:
    """1..14 for the layout the text matches (shape and a real instant), else NULL."""
    m = _matched(text)
    return F.when(m.getField("t").isNotNull(), m.getField("no"))


def parse_activity_time(text: Column | str) -> Column:
    """The UTC instant named by the text under its matching layout, else NULL."""
    return _matched(text).getField("t")


def with_activity_time(df, text_col: str = "activityTimestamp", layout_col: str = "layout_no",
                       time_col: str = "event_time"):
    """Add the matching layout number and the UTC instant of a time text column.

    Both columns are NULL when the text has none of the shapes or names no real instant.
    """
    m = "__matched"
    out = df.withColumn(m, _matched(text_col))
    out = out.withColumn(time_col, F.col(m).getField("t"))
    out = out.withColumn(layout_col, F.when(F.col(time_col).isNotNull(), F.col(m).getField("no")))
    return out.drop(m)


def epoch_millis(text: Column | str) -> Column:
    """Epoch milliseconds of the instant named by the text, else NULL."""
    return F.unix_millis(parse_activity_time(text))


def layouts_table_rows() -> list[tuple[int, str]]:
    """(layout_no, layout) pairs, plus 0 with '' for text matching none."""
    return [(0, "")] + [(i + 1, p) for i, p in enumerate(LAYOUTS)]
