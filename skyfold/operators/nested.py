"""Flattening RAW documents into rows.

A forecast document is an object with ``location``, ``current`` (ignored) and
``forecast.forecastday``: an array of days, each with an ``astro`` object and an
``hour`` array. A document yields max(D,1) x max(H,1) FLAT rows, D being its days and
H its hours summed over all days: every day's astro is paired with every hour of the
document (not only its own day).

``flatten_forecast`` computes those rows inside each input row with two generators, so
the whole step is one narrow, shuffle-free stage. The branch operators (location, astro,
hourly, their tagged union and the two left joins on the document id) compute the same
rows the long way and serve as its cross-check and as finer-grained building blocks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold import spec
from skyfold.functions import documents
from skyfold.functions import jsontext as J
from skyfold.functions.joins import join_small

DAYS_PATH = "$.forecast.forecastday"


#: Document ids leave this many bits for a row's place in its file.
ROW_BITS = 40


def with_document_id(raw: DataFrame, name: str = "doc_id") -> DataFrame:
    """Give every RAW row its own id (file names repeat, so they cannot serve).

    The id is made of the number of the row's table file and its place in that file. So every
    scan gives a row the same id, whatever columns it reads and however it splits the files.
    Rows that don't come straight from files are numbered by partition and position.
    """
    try:
        placed = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return raw.withColumn(name, F.monotonically_increasing_id())
    if len(raw.inputFiles()) == 1:
        number = F.lit(0).cast("long")
    else:
        files = placed.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
        placed, number = join_small(placed, files, "_file"), F.col("_number").cast("long")
    return placed.select(*raw.columns, (F.shiftleft(number, ROW_BITS) + F.col("_row")).alias(name))


def _doc(raw: DataFrame) -> Column:
    return J.parse(J.plain_numbers(F.col("src_json")))


def _days(doc: Column) -> Column:
    return J.member_array(doc, DAYS_PATH)


def _hours_of_day(day: Column) -> Column:
    return J.member_array(day, "$.hour")


def _all_hours(days: Column) -> Column:
    """Hour elements of all days of a document, in order; NULL when there are no days."""
    empty = F.array().cast("array<variant>")
    return F.flatten(F.transform(days, lambda d: F.coalesce(_hours_of_day(d), empty)))


def all_hours(doc: Column) -> Column:
    """Hour elements of all days of a parsed document, in order; NULL when there are no days."""
    return _all_hours(_days(doc))


def _text_struct(names: list[str]) -> str:
    return "struct<%s>" % ",".join(f"`{n}`:string" for n in names)


# Reading an object's members as text through one cast to a struct of strings is cheaper
# than one lookup per member; each member follows the same text rules as ``member_text``.
LOCATION_TYPE = _text_struct([member for _, member in spec.LOCATION_FIELDS])
ASTRO_TYPE = _text_struct(spec.ASTRO_FIELDS)
HOUR_TYPE = _text_struct(spec.HOUR_FIELDS)


def location_columns(doc: Column) -> list[Column]:
    loc = F.try_variant_get(doc, "$.location", LOCATION_TYPE)
    return [loc[member].alias(name) for name, member in spec.LOCATION_FIELDS]


def astro_columns(day: Column) -> list[Column]:
    astro = F.try_variant_get(day, "$.astro", ASTRO_TYPE)
    return [astro[f].alias(f) for f in spec.ASTRO_FIELDS]


def hour_columns(hour: Column) -> list[Column]:
    fields = F.try_variant_get(hour, "$", HOUR_TYPE)
    return [fields[f].alias(f) for f in spec.HOUR_FIELDS]


def has_location(doc: Column) -> Column:
    """The document is an object with a ``location`` member (JSON null counts)."""
    return J.member(doc, "$.location").isNotNull()


def flatten_forecast(raw: DataFrame, clock: Column) -> DataFrame:
    """RAW rows -> FLAT rows, one per pairing of a document's days with its hours.

    ``clock`` stamps ``dw_createts``; it may be a constant or an expression over the RAW
    row. Documents without a ``location`` member give no rows; absent days or hours give
    one row with NULLs in their place.

    Each document is parsed once; location fields are read once per document and astro
    fields once per day (into small structs) before the explodes, and hour fields from
    each exploded hour element, so the parsed document is never copied into the exploded
    rows. Both explodes are outer
    ones: a plain explode makes Spark infer a non-empty-array filter and push it, with
    the parse and the field reads inlined, down to the scan. Documents without a location
    are dropped through a marker inside the exploded day struct instead, a condition that
    cannot move below the explode.
    """
    doc = F.col("_doc")
    parsed = raw.select("filename", _doc(raw).alias("_doc"), clock.cast("timestamp").alias("_clock"))
    fields = parsed.select(
        "filename",
        "_clock",
        *location_columns(doc),
        has_location(doc).alias("_located"),
        _days(doc).alias("_days"),
    )
    keep = F.lit(True).alias("_keep")
    no_day = F.array(F.struct(*[F.lit(None).cast("string").alias(f) for f in spec.ASTRO_FIELDS], keep))
    astros = F.when(
        F.size("_days") > 0, F.transform("_days", lambda d: F.struct(*astro_columns(d), keep))
    ).otherwise(no_day)
    pairs = (
        fields.select(
            "filename",
            "_clock",
            *spec.LOCATION_COLUMNS,
            F.when(F.col("_located"), astros).alias("_astros"),
            _all_hours(F.col("_days")).alias("_hours"),
        )
        .select("filename", "_clock", *spec.LOCATION_COLUMNS, F.explode_outer("_astros").alias("_a"), "_hours")
        .where(F.col("_a._keep"))
        .select("filename", "_clock", *spec.LOCATION_COLUMNS, "_a", F.explode_outer("_hours").alias("_h"))
    )
    return pairs.select(
        "filename",
        F.lit(spec.SOURCE_LABEL).alias("source"),
        *spec.LOCATION_COLUMNS,
        *[F.col(f"_a.{f}").alias(f) for f in spec.ASTRO_FIELDS],
        *hour_columns(F.col("_h")),
        F.col("_clock").alias("dw_createts"),
    )


def flatten_object(raw: DataFrame) -> DataFrame:
    """One row per top-level member of each object document, except the member ``current``."""
    return (
        with_document_id(raw)
        .select("filename", "doc_id", F.explode_outer(J.object_members(_doc(raw))).alias("member", "_value"))
        .where(F.col("member").isNotNull() & (F.col("member") != F.lit("current")))
        .select("filename", "doc_id", "member", J.compact(F.col("_value")).alias("value"))
    )


def flatten_array(raw: DataFrame) -> DataFrame:
    """One row per forecast day (level ``day``) and per hour element (level ``hour``).

    Both levels come out of a single generator over each document, so the input is read
    once.
    """
    days = (
        with_document_id(raw)
        .select("filename", "doc_id", F.posexplode_outer(_days(_doc(raw))).alias("day_index", "_day"))
        .where(F.col("day_index").isNotNull())
    )

    def hour_entry(h: Column, i: Column) -> Column:
        return F.struct(
            F.lit("hour").alias("level"), i.cast("int").alias("hour_index"), J.compact(h).alias("value")
        )

    day_entry = F.struct(
        F.lit("day").alias("level"), F.lit(None).cast("int").alias("hour_index"), J.compact(F.col("_day")).alias("value")
    )
    hours = F.coalesce(_hours_of_day(F.col("_day")), F.array().cast("array<variant>"))
    entries = F.concat(F.array(day_entry), F.transform(hours, hour_entry))
    return days.select(
        "filename", "doc_id", F.col("day_index").cast("int").alias("day_index"), F.inline_outer(entries)
    ).select("filename", "doc_id", "level", "day_index", "hour_index", "value")


def _located(ided: DataFrame) -> DataFrame:
    docs = ided.select("filename", "doc_id", _doc(ided).alias("_doc"))
    return docs.where(has_location(F.col("_doc"))).select(
        "filename", "doc_id", F.lit(spec.SOURCE_LABEL).alias("source"), *location_columns(F.col("_doc"))
    )


def _day_rows(ided: DataFrame) -> DataFrame:
    """One row per forecast day. Outer explodes filtered on the generated position are used
    throughout: a plain explode makes Spark infer a filter that re-parses the document."""
    return (
        ided.select("doc_id", F.posexplode_outer(_days(_doc(ided))).alias("day_index", "_day"))
        .where(F.col("day_index").isNotNull())
        .withColumn("day_index", F.col("day_index").cast("int"))
    )


def _astro_rows(ided: DataFrame) -> DataFrame:
    return _day_rows(ided).select("doc_id", "day_index", *astro_columns(F.col("_day")))


def _hourly_rows(ided: DataFrame) -> DataFrame:
    return (
        _day_rows(ided)
        .select("doc_id", "day_index", F.posexplode_outer(_hours_of_day(F.col("_day"))).alias("hour_index", "_hour"))
        .where(F.col("hour_index").isNotNull())
        .select("doc_id", "day_index", F.col("hour_index").cast("int").alias("hour_index"), *hour_columns(F.col("_hour")))
    )


def extract_location(raw: DataFrame) -> DataFrame:
    """The seven location fields of each document that has a ``location`` member."""
    return _located(with_document_id(raw))


def extract_astro(raw: DataFrame) -> DataFrame:
    """The eight astro fields of every forecast day."""
    return _astro_rows(with_document_id(raw))


def extract_hourly(raw: DataFrame) -> DataFrame:
    """The 32 fields of every hour element of every forecast day."""
    return _hourly_rows(with_document_id(raw))


def union_tagged(raw: DataFrame) -> DataFrame:
    """Each day's astro object and hour array, stacked under the tags ``astro`` and ``hourly``."""
    tagged = F.array(
        F.struct(F.lit("astro").alias("tag"), J.compact(J.member(F.col("_day"), "$.astro")).alias("data")),
        F.struct(F.lit("hourly").alias("tag"), J.compact(J.member(F.col("_day"), "$.hour")).alias("data")),
    )
    return _day_rows(with_document_id(raw)).select("doc_id", "day_index", F.inline_outer(tagged)).select(
        "doc_id", "day_index", "tag", "data"
    )


def join_location_astro(location: DataFrame, astro: DataFrame) -> DataFrame:
    """Left join of location rows with astro rows on the document: a document without days survives."""
    return location.join(astro.drop("day_index"), "doc_id", "left").select(
        "filename", "doc_id", "source", *spec.LOCATION_COLUMNS, *spec.ASTRO_FIELDS
    )


def join_location_hourly(location_astro: DataFrame, hourly: DataFrame) -> DataFrame:
    """Left join with the hourly rows on the document only: every day meets every hour."""
    return location_astro.join(hourly.drop("day_index", "hour_index"), "doc_id", "left").select(
        "doc_id", "filename", "source", *spec.LOCATION_COLUMNS, *spec.ASTRO_FIELDS, *spec.HOUR_FIELDS
    )


def location_astro_rows(raw: DataFrame) -> DataFrame:
    """Location rows left-joined with astro rows, from one id'd reading of RAW."""
    ided = with_document_id(raw)
    return join_location_astro(_located(ided), _astro_rows(ided))


def flatten_by_joins(raw: DataFrame) -> DataFrame:
    """The branch-and-join form of :func:`flatten_forecast` (without the clock column).

    Each branch reads RAW on its own; a row has the same id in all of them.
    """
    ided = with_document_id(raw)
    return join_location_hourly(join_location_astro(_located(ided), _astro_rows(ided)), _hourly_rows(ided))


def lost_documents(raw: DataFrame) -> DataFrame:
    """RAW documents that HISTORY will have no row of: file, position in it (``doc_index``) and the reason."""
    doc = _doc(raw)
    reason = (
        F.when(F.col("has_location"), "no hour has country, region, local time and time")
        .when(doc.isNull(), "the document can't be parsed")
        .otherwise("the document has no location")
    )
    index = F.col("doc_index") if "doc_index" in raw.columns else F.lit(None).cast("int").alias("doc_index")
    return document_profile(raw, index).where("kept_rows = 0").select(
        "filename", "doc_index", "created_ts", reason.alias("reason")
    )


def document_profile(raw: DataFrame, *more: Column) -> DataFrame:
    """Per RAW row: days, hours, FLAT rows it yields and how many survive the not-null rule; and ``more``."""
    doc = _doc(raw)
    days = _days(doc)
    hours = _all_hours(days)
    loc_ok = F.lit(True)
    for member in ("country", "region", "localtime"):
        loc_ok = loc_ok & J.member_text(doc, f"$.location.{member}").isNotNull()
    timed = F.size(F.filter(F.coalesce(hours, F.array().cast("array<variant>")), lambda h: J.member_text(h, "$.time").isNotNull()))
    n_days = F.when(days.isNull(), F.lit(0)).otherwise(F.size(days))
    n_hours = F.when(hours.isNull(), F.lit(0)).otherwise(F.size(hours))
    located = has_location(doc)
    flat_rows = F.when(located, F.greatest(n_days, F.lit(1)) * F.greatest(n_hours, F.lit(1))).otherwise(0)
    kept_rows = F.when(located & loc_ok, F.greatest(n_days, F.lit(1)) * timed).otherwise(0)
    return raw.select(
        "filename",
        "created_ts",
        "src_json",
        F.coalesce(located, F.lit(False)).alias("has_location"),
        n_days.cast("int").alias("days"),
        n_hours.cast("int").alias("hours"),
        flat_rows.cast("int").alias("flat_rows"),
        kept_rows.cast("int").alias("kept_rows"),
        *more,
    )


USED_PATHS = (
    [f"$.location.{member}" for _, member in spec.LOCATION_FIELDS]
    + [f"$.forecast.forecastday[].astro.{f}" for f in spec.ASTRO_FIELDS]
    + [f"$.forecast.forecastday[].hour[].{f}" for f in spec.HOUR_FIELDS]
)


def document_schema(raw: DataFrame) -> DataFrame:
    """Each path and JSON type found in the documents: in how many, since when, and whether FLAT uses it.

    Text that isn't one JSON value, or is nested too deeply to be loaded, gives nothing.
    """
    found = raw.select("created_ts", F.explode(documents.typed_paths(F.col("src_json"))).alias("_found"))
    return (
        found.groupBy("_found")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("created_ts").alias("first_seen"), F.max("created_ts").alias("last_seen"))
        .select(F.col("_found.path").alias("path"), F.col("_found.type").alias("type"), "documents", "first_seen", "last_seen")
        .withColumn("used", F.col("path").isin(USED_PATHS))
    )
