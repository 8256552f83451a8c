"""The price-cleaning stage and the reports built on the same single pass.

Order of the rules, as the cleaning applies them:

1. drop rows with every column NULL;
2. drop exact repeats over all raw columns (before trimming, so copies with
   other padding or from another file stay);
3. trim every text column;
4. keep prices (trimmed text read as a number) from 50 to 300;
5. fill a NULL or blank date with a time in the month named by the file, else
   parse the text with the known layouts (failures become NULL);
6. drop rows missing a station name, a date or a price.

The only shuffle is that of the de-duplication.  Reports that need to know
how many raw rows stood behind each distinct row (stage counts, per-file
quality, the quarantine) start from ``count_copies``: the same aggregate with
a copy count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fuelstar.functions.dates import month_from_name, parse_timestamp, row_key
from fuelstar.functions.numbers import to_number, to_whole_number
from fuelstar.functions.text import strip_whitespace, url_basename
from fuelstar.operators.aggregates import describe_numeric, value_counts
from fuelstar.operators.cleaning import (
    PRICE_RANGE,
    SENTINEL_DATE_TOKENS,
    fill_time,
    in_price_range,
)
from fuelstar.operators.expand import expand_counts
from fuelstar.operators.positions import partition_count
from fuelstar.sources.tables import PRICE_COLUMNS

# Columns and types of a cleaned price row.
CLEAN_COLUMNS = (
    ("source_file", "string"),
    ("servicestationname", "string"),
    ("address", "string"),
    ("suburb", "string"),
    ("postcode", "int"),
    ("brand", "string"),
    ("fuelcode", "string"),
    ("priceupdateddate", "timestamp_ntz"),
    ("price", "double"),
)

# Names of the row-dropping steps, in order.
CLEANING_STEPS = ("drop_empty_rows", "drop_duplicate_rows", "filter_range", "drop_missing_required")


def _t(c: str) -> str:
    return f"t_{c}"


def annotate(rows: DataFrame, price_range=PRICE_RANGE) -> DataFrame:
    """Add the cleaning's view of each raw row.

    Keeps the raw columns and adds: ``t_<col>`` trimmed texts, ``is_empty``,
    ``price_num``, ``parsed_time`` (the date text parsed), ``update_time``
    (filled or parsed), ``postcode_num``, ``price_ok``, ``required_ok`` and
    ``kept`` (the row survives every rule).
    """
    trimmed = [strip_whitespace(F.col(c)).alias(_t(c)) for c in PRICE_COLUMNS]
    empty = F.lit(True)
    for c in PRICE_COLUMNS:
        empty = empty & F.col(c).isNull()
    stage = rows.select("*", *trimmed, empty.alias("is_empty"))

    date_text = F.col(_t("priceupdateddate"))
    fill = date_text.isNull() | (date_text == "")
    parsed = parse_timestamp(date_text, trim=False)
    key = row_key(*[_t(c) for c in PRICE_COLUMNS])
    update_time = F.when(fill, fill_time(F.col(_t("source_file")), key)).otherwise(parsed)
    price = to_number(F.col(_t("price")))
    stage = stage.select(
        "*",
        fill.alias("date_filled"),
        parsed.alias("parsed_time"),
        update_time.alias("update_time"),
        price.alias("price_num"),
        to_whole_number(F.col(_t("postcode"))).alias("postcode_num"),
    )
    price_ok = F.coalesce(in_price_range(F.col("price_num"), price_range), F.lit(False))
    required_ok = F.col(_t("servicestationname")).isNotNull() & F.col("update_time").isNotNull()
    return stage.select(
        "*",
        price_ok.alias("price_ok"),
        required_ok.alias("required_ok"),
        (~F.col("is_empty") & price_ok & required_ok).alias("kept"),
    )


def bring_copies_together(rows: DataFrame) -> DataFrame:
    """``rows`` dealt by their raw columns, so that a following aggregate over these needs no shuffle of its own.

    Few raw rows are repeats.  An aggregate before the shuffle would hold nearly
    all rows of its input split in memory, and compressed files unpack to splits
    of millions of rows.  After it, a task holds one shuffle partition.  The
    rows are counted first, so larger tables get more partitions, not larger ones.
    """
    # At least two: Spark doesn't deal by columns into a single partition.
    return rows.repartition(max(partition_count(rows.sparkSession, rows.count()), 2), *PRICE_COLUMNS)


def count_copies(raw: DataFrame) -> DataFrame:
    """Distinct raw rows (NULL equal to NULL) with the number of raw rows behind each: ``copies``."""
    return bring_copies_together(raw).groupBy(*PRICE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def clean_prices(raw: DataFrame, price_range=PRICE_RANGE, with_row_hash: bool = False) -> DataFrame:
    """Cleaned price rows: the typed columns of ``CLEAN_COLUMNS``.

    With ``with_row_hash`` a ``_row_hash`` column (64-bit hash of the raw row)
    is added; raw rows are distinct after de-duplication, so it separates
    cleaned rows that trimming made equal.
    """
    # The rules are evaluated once per raw row, before the de-duplication
    # shuffle.  Their results depend only on the raw columns, so they are the
    # same within a group of copies and ride through the aggregate as max();
    # the filter on them then stays above the aggregate instead of being
    # pushed below it and evaluated a second time.
    derived = ("update_time", "price_num", "postcode_num", "kept")
    rows = annotate(raw.select(*PRICE_COLUMNS), price_range).select(*PRICE_COLUMNS, *derived)
    clean = kept_rows(bring_copies_together(rows).groupBy(*PRICE_COLUMNS).agg(*[F.max(c).alias(c) for c in derived]))
    return clean if with_row_hash else clean.drop("_row_hash")


def kept_rows(distinct: DataFrame) -> DataFrame:
    """The cleaned rows, with ``_row_hash``, among distinct raw rows that hold the rules' results."""
    return distinct.where(F.col("kept")).select(
        *[strip_whitespace(c).alias(c) for c in ("source_file", "servicestationname", "address", "suburb")],
        F.col("postcode_num").alias("postcode"),
        *[strip_whitespace(c).alias(c) for c in ("brand", "fuelcode")],
        F.col("update_time").alias("priceupdateddate"),
        F.col("price_num").alias("price"),
        F.xxhash64(*PRICE_COLUMNS).alias("_row_hash"),
    )


def judged_rows(raw: DataFrame, price_range=PRICE_RANGE) -> DataFrame:
    """Distinct raw rows with their ``copies`` and the rules' results."""
    results = ("is_empty", "update_time", "price_num", "postcode_num", "price_ok", "required_ok", "kept")
    return annotate(count_copies(raw), price_range).select(*PRICE_COLUMNS, "copies", *results)


def store_judged_rows(raw: DataFrame, location: str, counts: Observation | None = None) -> DataFrame:
    """``judged_rows`` written once to ``location`` and read back, for the cleaned rows and all reports.

    ``counts`` gets the totals behind the stage and date counts while the rows are written.
    """
    judged = judged_rows(raw)
    if counts:
        judged = judged.observe(counts, *_stage_totals(), *_date_totals())
    judged.write.mode("overwrite").option("compression", "zstd").parquet(f"{location}/judged_rows")
    return raw.sparkSession.read.parquet(f"{location}/judged_rows")


def store_reports(judged: DataFrame, location: str, counts: Observation) -> None:
    """Store the cleaning's reports: stage counts, date quality, price summary and rows per fuel code.

    ``counts`` comes from ``store_judged_rows``; only the other two reports read the rows.
    """
    clean, found = kept_rows(judged), counts.get
    totals = judged.sparkSession.createDataFrame([tuple(found.values())], ", ".join(f"{name} long" for name in found)).coalesce(1)
    reports = {
        "stage_row_counts": _stage_report(totals),
        "bad_value_counts": _date_report(totals),
        "price_summary": describe_numeric(clean, "price"),
        "fuel_code_counts": value_counts(clean, "fuelcode"),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{location}/reports/{name}")


def stage_row_counts(raw: DataFrame, price_range=PRICE_RANGE) -> DataFrame:
    """Rows before and after each row-dropping step: ``step_no, stage, rows_before, rows_after``."""
    return stage_counts(judged_rows(raw, price_range))


def stage_counts(judged: DataFrame) -> DataFrame:
    """``stage_row_counts`` from rows judged before."""
    return _stage_report(judged.agg(*_stage_totals()))


def _stage_totals() -> list[Column]:
    live = ~F.col("is_empty")
    return [
        F.sum("copies").alias("raw"),
        F.sum(F.when(live, F.col("copies")).otherwise(0)).alias("non_empty"),
        F.count_if(live).alias("distinct"),
        F.count_if(live & F.col("price_ok")).alias("in_range"),
        F.count_if(F.col("kept")).alias("kept"),
    ]


def _stage_report(totals: DataFrame) -> DataFrame:
    steps = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step_no"),
                F.lit(name).alias("stage"),
                F.col(before).cast("long").alias("rows_before"),
                F.col(after).cast("long").alias("rows_after"),
            )
            for i, (name, before, after) in enumerate(
                zip(CLEANING_STEPS, ("raw", "non_empty", "distinct", "in_range"), ("non_empty", "distinct", "in_range", "kept"))
            )
        ]
    )
    return totals.select(F.inline(steps)).select("step_no", "stage", "rows_before", "rows_after")


def quarantine_rejected_rows(raw: DataFrame, price_range=PRICE_RANGE) -> DataFrame:
    """Every raw row the cleaning removes, raw text kept, with the first rule it broke.

    ``reason`` is 'empty', 'repeat' (a copy beyond the first of a distinct row),
    'price' or 'required'.  Together with the cleaned rows this accounts for
    every raw row exactly once.
    """
    return rejected_rows(judged_rows(raw, price_range))


def rejected_rows(a: DataFrame) -> DataFrame:
    """``quarantine_rejected_rows`` from rows judged before."""
    raw_cols = list(PRICE_COLUMNS)
    empty = a.where(F.col("is_empty")).select(*raw_cols, F.lit("empty").alias("reason"), "copies")
    repeats = a.where(~F.col("is_empty")).select(
        *raw_cols, F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("copies")
    )
    first_reason = F.when(~F.col("price_ok"), "price").when(~F.col("required_ok"), "required")
    firsts = a.where(~F.col("is_empty") & ~F.col("kept")).select(
        *raw_cols, first_reason.alias("reason"), F.lit(1).cast("long").alias("copies")
    )
    return expand_counts(empty.unionByName(repeats).unionByName(firsts), "copies")


def bad_value_counts(raw: DataFrame, date_col: str = "priceupdateddate") -> DataFrame:
    """Missing, blank and placeholder update dates after de-duplication and trimming (one row)."""
    return date_counts(bring_copies_together(raw.select(*PRICE_COLUMNS)).distinct(), date_col)


def date_counts(distinct: DataFrame, date_col: str = "priceupdateddate") -> DataFrame:
    """``bad_value_counts`` from distinct raw rows."""
    return _date_report(distinct.agg(*_date_totals(date_col)))


def _date_totals(date_col: str = "priceupdateddate") -> list[Column]:
    d = strip_whitespace(F.col(date_col))
    return [
        F.count_if(d.isNull()).alias("null_count"),
        F.count_if(d == "").alias("blank_count"),
        F.count_if(F.lower(d).isin(list(SENTINEL_DATE_TOKENS))).alias("invalid_count"),
    ]


def _date_report(counts: DataFrame) -> DataFrame:
    return counts.select(
        "null_count", "blank_count", "invalid_count",
        (F.col("null_count") + F.col("blank_count") + F.col("invalid_count")).alias("total_bad"),
    )


def file_quality_report(raw: DataFrame, price_range=PRICE_RANGE) -> DataFrame:
    """Per source file: raw rows, repeats, bad and filled dates, bad prices, kept and late rows."""
    a = annotate(count_copies(raw), price_range)
    date_text = F.col(_t("priceupdateddate"))
    copies = F.col("copies")
    file_month = month_from_name(url_basename(F.col(_t("source_file"))))
    late = F.col("kept") & file_month.isNotNull() & (F.col("update_time") < file_month.cast("timestamp_ntz"))
    bad_date = date_text.isNotNull() & (date_text != "") & F.col("parsed_time").isNull()
    return a.groupBy("source_file").agg(
        F.sum(copies).alias("raw_rows"),
        (F.sum(copies) - F.count(F.lit(1))).alias("repeat_rows"),
        F.sum(F.when(bad_date, copies).otherwise(0)).alias("bad_date_rows"),
        F.sum(F.when(F.col("date_filled"), copies).otherwise(0)).alias("filled_date_rows"),
        F.sum(F.when(~F.col("price_ok"), copies).otherwise(0)).alias("bad_price_rows"),
        F.count_if(F.col("kept")).alias("kept_rows"),
        F.count_if(late).alias("late_rows"),
    ).select(
        "source_file",
        *[F.col(c).cast("long").alias(c) for c in ("raw_rows", "repeat_rows", "bad_date_rows", "filled_date_rows", "bad_price_rows", "kept_rows", "late_rows")],
    )
