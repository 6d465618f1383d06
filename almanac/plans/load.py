"""Full loads of the archive into the published temperature and pressure tables.

Plan of one load (per family)::

    obs_lines ──┐
                ├─ join declared layout (broadcast when small)
    deliveries ─┤
    layouts ────┘
        ── trim + split + classify + bind (one projection, all eras at once)
        ── shuffle on (year, month) ── drop landed copies ── observe(read / rejected / kept)
        ── keep ``kept`` ── partitioned static overwrite of the external table
        ── read back: rows written

The raw lines are scanned once and the write gathers all line counts; the
read-back count is the second and last action.  Nothing passes through
Python workers.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions import lines as L
from almanac.operators import audit, parse
from almanac.operators.joins import broadcast_if_small
from almanac.sources import catalog, tables
from almanac.sources import schemas as S

log = logging.getLogger(__name__)

LINE_KEY = ["file_id", "line_no"]


@dataclass(frozen=True)
class Inputs:
    """The raw archive tables, read with declared schemas."""

    obs_lines: DataFrame
    deliveries: DataFrame
    layouts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Inputs":
        return cls(
            tables.read_obs_lines(spark, root),
            tables.read_deliveries(spark, root),
            tables.read_layouts(spark, root),
        )


class MalformedLinesError(ValueError):
    """Raised by a load in fail mode; ``lines`` lists the fatal lines."""

    def __init__(self, message: str, lines: DataFrame):
        super().__init__(message)
        self.lines = lines


def files_of(inputs: Inputs, family: str | None = None) -> DataFrame:
    """Delivered files with their layout attributes, optionally of one family."""
    files = parse.declared_files(inputs.deliveries, inputs.layouts)
    return files if family is None else files.where(F.col("family") == family)


def classified_lines(inputs: Inputs, family: str | None = None, once: bool = True) -> DataFrame:
    """Distinct lines of a family's files, tokenized, with their outcome.

    With ``family=None`` every distinct line is returned; lines of files with
    a NULL or unknown layout then have outcome ``unknown_layout``.  Without
    ``once`` a family's lines that landed twice stay.
    """
    lines = inputs.obs_lines.select("file_id", "line_no", "site_id", "value")
    if family is None:
        files = parse.declared_files(inputs.deliveries, inputs.layouts)
        attrs = broadcast_if_small(files.select("file_id", "delivered_at", *parse.LAYOUT_ATTRS, *parse.POSITION_ATTRS))
        joined = parse.distinct_lines(lines).join(attrs, "file_id", "left")
        return parse.classify(joined)
    return parse.classify(parse.lines_with_layout(lines, files_of(inputs, family), once))


def family_rows(inputs: Inputs, family: str, typed: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Every distinct line of a family bound to table columns, with ``_outcome``."""
    return parse.bind_rows(classified_lines(inputs, family), family, typed, keep=[parse.OUTCOME] + (keep or []))


def rows_by_month(inputs: Inputs, family: str, typed: bool = True) -> DataFrame:
    """The rows of :func:`family_rows`, with those of a month in one task, ready for a partitioned write.

    Copies of a line are equal, so they meet in their month and are dropped there:
    the lines' text isn't shuffled, and their rows are shuffled only once.
    Rejected lines may have no month and are dealt by line.
    """
    lines = inputs.obs_lines.select(*LINE_KEY, "site_id", "value")
    classified = parse.classify(parse.lines_with_layout(lines, files_of(inputs, family), once=False))
    rows = parse.bind_each(classified, family, typed)
    kept = F.col(parse.OUTCOME) == L.KEPT
    home = F.when(kept, F.xxhash64(*S.PARTITION_BY)).otherwise(F.xxhash64(*LINE_KEY))
    # numbers are no keys of the grouping, which would turn -0.0 into 0.0
    numbers = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.DoubleType)]
    keys = [c for c in rows.columns if c not in numbers]
    dealt = rows.withColumn("_home", home).repartition("_home")
    return dealt.groupBy("_home", *keys).agg(*[F.first(c).alias(c) for c in numbers]).select(*rows.columns) if numbers else dealt.distinct().drop("_home")


def kept_rows(inputs: Inputs, family: str, typed: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Rows a full load of ``family`` keeps, in table column order (lazy)."""
    return parse.bind_kept(classified_lines(inputs, family), family, typed, keep=keep)


def kept_of_both(inputs: Inputs, columns: list[str] | None = None, keep: list[str] | None = None, once: bool = True) -> DataFrame:
    """Typed rows that either load keeps, with their ``family``, from one scan of the lines.

    Each row has its line identity, the day, the station type and ``columns``:
    measures and unit labels of either table, NULL where the row's layout has none.
    Without ``once`` a line that landed twice may give two equal rows.
    """
    files = files_of(inputs).where(F.col("family").isNotNull())
    lines = inputs.obs_lines.select("file_id", "line_no", "site_id", "value")
    classified = parse.classify(parse.lines_with_layout(lines, files, once))
    body = [*S.KEYS, S.STATION, *(columns or [])]
    return parse.bind_kept(classified, None, keep=["family", *(keep or [])], body=body)


def kept_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows the temperature load keeps, without writing them."""
    return kept_rows(Inputs.read(spark, root), "temperature")


def kept_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows the pressure load keeps, without writing them."""
    return kept_rows(Inputs.read(spark, root), "pressure")


def read_era(spark: SparkSession, root: str, layout: str) -> DataFrame:
    """Typed rows of the files that declared exactly ``layout``.

    An unknown layout name raises before any line is read.  The union of
    the eras of a family is that family's load.
    """
    inputs = Inputs.read(spark, root)
    found = inputs.layouts.where(F.col("layout") == layout).select("family").limit(1).collect()
    if not found:
        raise KeyError(f"unknown layout {layout!r}")
    family = found[0]["family"]
    files = files_of(inputs, family).where(F.col("layout") == layout)
    lines = inputs.obs_lines.select("file_id", "line_no", "site_id", "value")
    return parse.bind_kept(parse.classify(parse.lines_with_layout(lines, files)), family)


def read_temperature_era(spark: SparkSession, root: str, layout: str = "temperature_1859_1960") -> DataFrame:
    """Typed temperature rows of one layout's files."""
    if not layout.startswith("temperature_"):
        raise KeyError(f"{layout!r} is not a temperature layout")
    return read_era(spark, root, layout)


def read_pressure_era(spark: SparkSession, root: str, layout: str = "pressure_1859_1861") -> DataFrame:
    """Typed pressure rows of one layout's files."""
    if not layout.startswith("pressure_"):
        raise KeyError(f"{layout!r} is not a pressure layout")
    return read_era(spark, root, layout)


def fatal_lines(inputs: Inputs, family: str) -> DataFrame:
    """Lines that abort a load in fail mode: blank, short or bad-key lines.

    Copies are dropped among these lines only, so that no other line is shuffled.
    """
    fatal = [L.BLANK_LINE, L.SHORT_LINE, L.BAD_KEY]
    line = [*LINE_KEY, "site_id", "value", F.col(parse.OUTCOME).alias("reason")]
    found = parse.select_outcomes(classified_lines(inputs, family, once=False), fatal, line)
    return parse.distinct_lines(found).select(*LINE_KEY, "reason")


def refused_files(inputs: Inputs) -> DataFrame:
    """Delivered files whose layout is NULL or names no layout; never loaded."""
    return files_of(inputs).where(F.col("family").isNull()).select("file_id", "site_id", "layout", "path")


def refused_table(family: str) -> str:
    """Table of the files that a family's last load refused."""
    return f"{S.DATABASE}.refused_{family}_files"


def list_refused_files(spark: SparkSession, inputs: Inputs, family: str) -> int:
    """Write the refused files as a table beside the loaded one; returns how many."""
    return catalog.publish_flat(refused_files(inputs), refused_table(family)).count()


def load_rows(
    spark: SparkSession,
    root: str,
    family: str,
    location: str | None = None,
    typed: bool = True,
    on_malformed: str = "drop",
) -> tuple[DataFrame, DataFrame]:
    """Load every text line of ``family`` into its published table.

    Replaces the whole table.  Without a ``location`` the rows go to a fresh
    folder, to which the table is then switched.  Returns the one-row report and
    the rows written, which stay those of this load when another one replaces the
    table.  Raises :class:`~almanac.operators.audit.IntegrityError` when the rows
    kept differ from the rows written.  With ``on_malformed="fail"`` every line
    is validated before any write and a blank, short or bad-key line raises
    :class:`MalformedLinesError`, leaving the published table untouched.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    name = S.table_name(family)
    if location is not None:
        catalog.check_location(location, [root])
    inputs = Inputs.read(spark, root)

    if on_malformed == "fail":
        fatal = fatal_lines(inputs, family)
        if not fatal.isEmpty():
            raise MalformedLinesError(f"{name}: malformed lines found; nothing was written", fatal)

    n_refused = list_refused_files(spark, inputs, family)
    if n_refused:
        log.warning("%s: %d files with a NULL or unknown layout were refused (see %s)", name, n_refused, refused_table(family))
    return publish_classified(rows_by_month(inputs, family, typed), name, S.table_schema(family, typed), location, by_month=True)


def load_family(
    spark: SparkSession,
    root: str,
    family: str,
    location: str | None = None,
    typed: bool = True,
    on_malformed: str = "drop",
) -> DataFrame:
    """Load a family as :func:`load_rows` does; returns the one-row report."""
    report, _ = load_rows(spark, root, family, location, typed, on_malformed)
    return report


def publish_classified(
    rows: DataFrame, name: str, schema: T.StructType, location: str | None = None, by_month: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Publish the kept ones of ``rows``, which carry their outcome, as the table ``name``.

    Returns the report and the rows written.  Lines are counted as they are
    written, and the rows written are counted in this load's own folder.
    ``by_month`` says that the rows of each month are already together.
    """
    spark = rows.sparkSession
    observation = Observation(f"load_{name.split('.')[-1]}")
    rows = (rows if by_month else catalog.partitioned(rows)).observe(observation, *audit.outcome_metrics(F.col(parse.OUTCOME)))
    kept = rows.where(F.col(parse.OUTCOME) == L.KEPT).drop(parse.OUTCOME)
    with catalog.metrics_survive_empty_input(spark):
        if location is None:
            written_to = catalog.publish(kept, name, schema)
        else:
            written_to = location
            catalog.overwrite_table(kept, name, location)
    metrics = observation.get
    stored = spark.read.schema(schema).parquet(written_to)
    written = stored.count()
    read, rejected, kept_n = (int(metrics.get(m) or 0) for m in ("rows_read", "rows_rejected", "rows_kept"))
    reasons = ", ".join(f"{r} {int(metrics.get(r) or 0)}" for r in L.LINE_REASONS)
    log.info("%s: read %d, rejected %d (%s), kept %d, written %d", name, read, rejected, reasons, kept_n, written)
    result = audit.report(spark, name, read, rejected, kept_n, written)
    if kept_n != written or read != rejected + kept_n:
        raise audit.IntegrityError(f"{name}: kept {kept_n} rows but the table holds {written}")
    return result, stored


def load_temperature(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Full typed temperature load; returns the published table read back."""
    _, rows = load_rows(spark, root, "temperature", location)
    return rows


def load_pressure(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Full typed pressure load; returns the published table read back."""
    _, rows = load_rows(spark, root, "pressure", location)
    return rows


def load_temperature_text(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Full temperature load in the all-string form ('NaN' for anything missing)."""
    _, rows = load_rows(spark, root, "temperature", location, typed=False)
    return rows


def load_pressure_text(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Full pressure load in the all-string form ('NaN' for anything missing)."""
    _, rows = load_rows(spark, root, "pressure", location, typed=False)
    return rows


def load_all(
    spark: SparkSession,
    root: str,
    temperature_location: str | None = None,
    pressure_location: str | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Load temperature, then pressure; one report row per table.

    A failure in one table does not stop the other.  After both have been
    attempted, the first failure is raised (unless ``raise_on_failure`` is
    false, in which case the failed table's row reports ``ok = false``).
    """
    reports: list[DataFrame] = []
    errors: list[BaseException] = []
    for family, location in (("temperature", temperature_location), ("pressure", pressure_location)):
        try:
            reports.append(load_family(spark, root, family, location))
        except Exception as exc:  # both tables are attempted before raising
            log.error("load of %s failed: %s", S.table_name(family), exc)
            errors.append(exc)
            reports.append(audit.report(spark, S.table_name(family), 0, 0, 0, 0).withColumn("ok", F.lit(False)))
    if errors and raise_on_failure:
        raise errors[0]
    out = reports[0]
    for other in reports[1:]:
        out = out.unionByName(other)
    return out


def strict_load_temperature(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Temperature load in fail mode.

    Returns the fatal lines (``file_id, line_no, reason``): empty when the
    load went ahead, otherwise the lines that stopped it before any write.
    """
    try:
        load_family(spark, root, "temperature", location, on_malformed="fail")
    except MalformedLinesError as err:
        log.error("%s", err)
        return err.lines
    return fatal_lines(Inputs.read(spark, root), "temperature")


def line_counts(inputs: Inputs) -> DataFrame:
    """Lines read, rejected and kept per family, recomputed from the raw lines."""
    files = files_of(inputs).where(F.col("family").isNotNull())
    lines = inputs.obs_lines.select(*LINE_KEY, "site_id", "value")
    classified = parse.classify(parse.lines_with_layout(lines, files, once=False))
    # copies of a line set the same bit, so neither they nor the lines' text are shuffled
    words = classified.groupBy("family", parse.OUTCOME, "file_id", L.line_word(F.col("line_no")).alias("word")).agg(
        L.line_bits(F.col("line_no")).alias("bits")
    )
    table = F.when(F.col("family") == "temperature", F.lit(S.TEMPERATURE_TABLE)).otherwise(F.lit(S.PRESSURE_TABLE))
    count, kept = F.bit_count("bits").cast("long"), F.col(parse.OUTCOME) == L.KEPT
    return words.groupBy(table.alias("table_name")).agg(
        F.sum(count).alias("rows_read"),
        F.sum(F.when(kept, 0).otherwise(count)).alias("rows_rejected"),
        F.sum(F.when(kept, count).otherwise(0)).alias("rows_kept"),
    )


def reconcile_load_counts(spark: SparkSession, root: str, raise_on_mismatch: bool = True) -> DataFrame:
    """Recompute line counts from the raw input and compare them with the
    rows found in the published tables (read through the catalog)."""
    counts = line_counts(Inputs.read(spark, root))
    written = [
        catalog.read_table(spark, name).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written"
        )
        for name in (S.TEMPERATURE_TABLE, S.PRESSURE_TABLE)
        if catalog.table_exists(spark, name)
    ]
    found = written[0]
    for other in written[1:]:
        found = found.unionByName(other)
    # a row for each table; kept, so that the lines are parsed once and not again by whoever reads the result
    compared = audit.reconcile(counts, found).collect()
    if raise_on_mismatch and not all(r["ok"] for r in compared):
        raise audit.IntegrityError("published tables do not match the raw input")
    return spark.createDataFrame(compared, audit.REPORT_SCHEMA)
