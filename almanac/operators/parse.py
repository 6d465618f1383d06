"""Parse raw lines by their declared layout in one distributed pass.

A layout is data (a row of the ``layouts`` table): its width, the output
columns bound to token 3, 4, ... and its constant labels.  Each line is joined
to its file's layout row, so lines of all twelve eras are classified and bound
by the same column expressions in a single scan -- no per-era branch, no
union, no Python.  A field is bound with ``array_position(fields, column)``;
a field the era lacks gets position 0 and stays missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions import lines as L
from almanac.operators.joins import broadcast_if_small, fits_broadcast
from almanac.sources import schemas as S

# Columns a layout row contributes to each line.
LAYOUT_ATTRS = [
    "layout",
    "family",
    "first_year",
    "last_year",
    "width",
    "fields",
    "station_type",
    "air_pressure_unit",
    "barometer_obs_unit",
    "barometer_temperature_obs_unit",
]

TRIMMED, TOKENS, OUTCOME = "_trimmed", "_tokens", "_outcome"

# Every measure column of either table; each gets a token position per layout.
ALL_MEASURES = S.TEMPERATURE_MEASURES + S.PRESSURE_MEASURES


def position_column(name: str) -> str:
    return f"_pos_{name}"


def with_positions(layouts: DataFrame) -> DataFrame:
    """Add, per measure column, the 0-based token index a layout binds to it
    (NULL when the layout lacks the field).

    Computed once per layout row on the small side, so a line only indexes
    its token array.
    """
    pos = [
        F.when(F.array_position("fields", F.lit(m)) > 0, F.array_position("fields", F.lit(m)) + (L.FIRST_MEASURE - 1))
        .cast("int")
        .alias(position_column(m))
        for m in ALL_MEASURES
    ]
    return layouts.select("*", *pos)


POSITION_ATTRS = [position_column(m) for m in ALL_MEASURES]


def declared_files(deliveries: DataFrame, layouts: DataFrame) -> DataFrame:
    """Each delivered file with the attributes of the layout it declared.

    ``family`` is NULL when the declared layout is NULL or names no layout
    (an exact, case-sensitive match); such files are never loaded.
    """
    return deliveries.join(broadcast_if_small(with_positions(layouts)), "layout", "left").select(
        "file_id",
        "site_id",
        "path",
        "delivered_at",
        "declared_lines",
        *LAYOUT_ATTRS,
        *POSITION_ATTRS,
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no): a line landed twice counts once.

    Rows with the same (file_id, line_no) are identical copies, so a plain
    ``distinct`` over the selected line columns is exact.  It runs as a hash
    aggregate with map-side partial de-duplication, and the shuffle hashes
    on every column (the full line key included), so one huge file still
    spreads over many tasks.
    """
    return lines.distinct()


def lines_with_layout(lines: DataFrame, files: DataFrame, once: bool = True) -> DataFrame:
    """Distinct lines joined to their file's layout attributes.

    Without ``once`` lines that landed twice stay, and nothing is shuffled when
    the file list is small: for uses on which copies have no effect.

    ``files`` is a (possibly filtered) :func:`declared_files`; lines of files
    outside it are dropped.  When the file list is proven small it is
    broadcast: lines of other files are dropped by a map-side semi join
    before the de-duplication shuffle, and the attributes are attached after
    it.  Otherwise the distinct lines are joined by a shuffle on ``file_id``
    (adaptive execution splits a file that holds a large share of lines).
    """
    attrs = files.select("file_id", "delivered_at", *LAYOUT_ATTRS, *POSITION_ATTRS)
    if not once:
        return lines.join(broadcast_if_small(attrs), "file_id")
    if fits_broadcast(attrs):
        wanted = lines.join(F.broadcast(attrs.select("file_id")), "file_id", "left_semi")
        return distinct_lines(wanted).join(F.broadcast(attrs), "file_id")
    return distinct_lines(lines).join(attrs, "file_id")


def with_tokens(df: DataFrame) -> DataFrame:
    """Add the trimmed line and its whitespace tokens."""
    return df.withColumn(TRIMMED, L.trim_line(F.col("value"))).withColumn(
        TOKENS, L.split_tokens(F.col(TRIMMED))
    )


def outcome() -> Column:
    """Outcome of a tokenized line: ``unknown_layout``, a reject reason, or ``kept``."""
    return F.when(F.col("family").isNull(), F.lit(L.UNKNOWN_LAYOUT)).otherwise(
        L.reject_reason(F.col("value"), F.col(TRIMMED), F.col(TOKENS), F.col("width"))
    )


def classify(df: DataFrame) -> DataFrame:
    """Tokenize lines that carry layout attributes and add their outcome."""
    return with_tokens(df).withColumn(OUTCOME, outcome())


def token_count() -> Column:
    return L.token_count(F.col("value"), F.col(TRIMMED), F.col(TOKENS)).cast("int")


def field_token(name: str) -> Column:
    """Token bound to output column ``name`` by the line's layout, or NULL."""
    return L.token_at(F.col(TOKENS), F.col(position_column(name)))


def key_token(index: int) -> Column:
    return L.token_at(F.col(TOKENS), index)


def bound_columns(
    family: str | None, typed: bool = True, ids: list[str] | None = None, body: list[str] | None = None
) -> list[Column]:
    """Table columns of ``family`` bound from a classified line.

    ``ids`` are the identity columns copied in front (by default the line
    identity ``file_id, line_no, site_id``).  ``body`` names the columns after
    them, of either family; by default they are all those of ``family``.

    Typed: keys as INT, measures as DOUBLE (finite decimals, else NULL), labels
    from the layout (NULL where none).  Text: tokens verbatim and the string
    ``NaN`` for anything the era lacks.
    """
    ids = S.LINE_ID if ids is None else ids
    out: list[Column] = []
    for name in ids + (S.body_columns(family) if body is None else body):
        if name in ids:
            expr = F.col(name)
        elif name in S.KEYS:
            token = key_token({"year": L.YEAR, "month": L.MONTH, "day": L.DAY}[name])
            expr = L.key_int(token) if typed else token
        elif name == S.STATION:
            expr = F.col("station_type")
        elif name in S.UNIT_LABELS:
            expr = F.col(name)
        else:
            token = field_token(name)
            expr = L.finite_number(token) if typed else token
        if not typed and name not in ids:
            expr = F.coalesce(expr, F.lit(L.MISSING))
        out.append(expr.alias(name))
    return out


def bind_rows(
    classified: DataFrame,
    family: str,
    typed: bool = True,
    keep: list[str] | None = None,
    ids: list[str] | None = None,
) -> DataFrame:
    """Project classified lines onto the family's table columns.

    ``keep`` names extra columns to carry along (for example the outcome or
    ``delivered_at``); they follow the table columns.
    """
    extra = [F.col(c) for c in (keep or [])]
    return classified.select(*bound_columns(family, typed, ids), *extra)


def bind_each(classified: DataFrame, family: str, typed: bool = True) -> DataFrame:
    """Like :func:`bind_rows` with the outcome, but surely tokenizing each line once (see :func:`bind_kept`)."""
    row = F.struct(*bound_columns(family, typed), F.col(OUTCOME))
    return classified.select(F.inline(F.when(F.col(OUTCOME).isNotNull(), F.array(row))))


def select_outcomes(classified: DataFrame, outcomes: list[str], columns: list[Column | str]) -> DataFrame:
    """``columns`` of the lines with one of these outcomes, surely tokenizing each line once (see :func:`bind_kept`)."""
    return classified.select(F.inline(F.when(F.col(OUTCOME).isin(outcomes), F.array(F.struct(*columns)))))


def bind_kept(
    classified: DataFrame,
    family: str | None,
    typed: bool = True,
    keep: list[str] | None = None,
    ids: list[str] | None = None,
    body: list[str] | None = None,
) -> DataFrame:
    """Bound rows of the kept lines only.

    Each line yields a zero- or one-element array that is flattened with
    ``inline``.  Unlike a filter on the outcome, which the optimizer would
    push below the tokenizing projection and so tokenize each line again
    for every reference, this keeps the tokens computed once per line.
    """
    cols = bound_columns(family, typed, ids, body) + [F.col(c) for c in (keep or [])]
    row = F.when(F.col(OUTCOME) == L.KEPT, F.array(F.struct(*cols))).otherwise(F.array())
    return classified.select(F.inline(row))
