"""Decoding of the weather provider's JSON responses.

A response decodes when its body is a JSON object whose ``data`` member is
an array of rows, each row a time ``yyyy-MM-dd HH:mm`` followed by one JSON
number or null per weather parameter.  Decoding is a narrow, per-row
transformation: each body is parsed on the executors and the rows of
``data`` are exploded by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliocast.constants import WEATHER_PARAMS
from heliocast.operators.common import bounded_broadcast, run_column

TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})\z"
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_time(text: Column) -> Column:
    """Naive timestamp of a ``yyyy-MM-dd HH:mm`` string; NULL if it is not one."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, TIME_PATTERN, i).cast("int")

    return F.when(text.rlike(TIME_PATTERN),
                  F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)))


def _is_number_or_null(cell: Column) -> Column:
    kind = F.schema_of_variant(cell)
    return (kind == F.lit("VOID")) | kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")


def _time_of(cell: Column) -> Column:
    return F.when(F.schema_of_variant(cell) == F.lit("STRING"),
                  parse_time(F.try_variant_get(cell, "$", "string")))


def validate_payloads(payloads: DataFrame, params: tuple[str, ...] = WEATHER_PARAMS) -> DataFrame:
    """Payloads with their parsed ``_rows`` and a ``reason`` (NULL if they decode).

    Bodies are parsed to VARIANT, which keeps each JSON value's type, so a
    quoted number or a boolean is told apart from a number.  Each check is a
    higher-order array function evaluated in the JVM; the first failing
    check names the reason.  Members of equal name are allowed, since only
    ``data`` counts; the session's setting for that stays switched on.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    width = len(params) + 1
    # The parser ignores text after a value.  Inside an array that ends with a digest of the
    # body, anything besides one value moves or removes that last element.
    end = F.sha1("body")
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), end, F.lit('"]')))
    # Exploding keeps the optimizer from copying the parse into every expression on it.
    parsed = payloads.select(*run_column(payloads), "geo_id", "fetched_at", "body", end.alias("_end"), F.explode(F.array(pair)).alias("_pair"))
    whole = F.try_variant_get("_pair", "$[1]", "string") == F.col("_end")
    parsed = parsed.withColumn("_doc", F.when(whole, F.try_variant_get("_pair", "$[0]", "variant")))
    d = F.col("_doc")
    rows = F.try_variant_get(d, "$.data", "array<variant>")
    parsed = parsed.withColumn("_data", rows).withColumn(
        "_rows", F.transform("_data", lambda r: F.try_variant_get(r, "$", "array<variant>")))
    data, cells = F.col("_data"), F.col("_rows")
    reason = (
        F.when(F.col("body").isNull() | (F.trim("body") == F.lit("")), F.lit("empty body"))
         .when(d.isNull(), F.lit("not JSON (error page or truncated body)"))
         .when(~F.schema_of_variant(d).startswith("OBJECT"), F.lit("not a JSON object"))
         .when(F.variant_get(d, "$.data", "variant").isNull(), F.lit("no data member"))
         .when(data.isNull(), F.lit("data is not an array"))
         .when(F.exists(cells, lambda r: r.isNull()), F.lit("a data element is not an array"))
         .when(F.exists(cells, lambda r: F.size(r) != F.lit(width)),
               F.lit(f"a data row does not have {width} entries"))
         .when(F.exists(cells, lambda r: _time_of(r[0]).isNull()),
               F.lit("a data row has no yyyy-MM-dd HH:mm time"))
         .when(F.exists(cells, lambda r: ~F.forall(F.slice(r, 2, len(params)), _is_number_or_null)),
               F.lit("a data row has a value that is not a number or null"))
    )
    return parsed.select(*run_column(parsed), "geo_id", "fetched_at", "_rows", reason.alias("reason"))


def explode_rows(valid: DataFrame, params: tuple[str, ...] = WEATHER_PARAMS) -> DataFrame:
    """One row per element of ``data`` of each decoding payload.

    ``_elem`` keeps the element's position in its body, which breaks ties
    between two rows of one payload for the same hour.
    """
    exploded = valid.select(*run_column(valid), "geo_id", "fetched_at", F.posexplode("_rows").alias("_elem", "_row"))
    row = F.col("_row")
    return exploded.select(
        *run_column(valid), "geo_id", "fetched_at",
        _time_of(row[0]).alias("datetime_msc"),
        *[F.try_variant_get(row[i + 1], "$", "double").alias(p) for i, p in enumerate(params)],
        "_elem")


def decode_weather(payloads: DataFrame, params: tuple[str, ...] = WEATHER_PARAMS) -> DataFrame:
    """Hourly rows of every payload that decodes; others contribute nothing."""
    valid = validate_payloads(payloads, params).where(F.col("reason").isNull())
    return explode_rows(valid, params).drop("_elem")


def weather_rejects(validated: DataFrame, stations: DataFrame) -> DataFrame:
    """Payloads that cannot be ingested, with the reason.

    A payload that decodes but comes from a station missing from the station
    list is rejected too, so that none of its rows reaches the history.
    """
    known = stations.select("geo_id").distinct().withColumn("_known", F.lit(True))
    flagged = validated.join(bounded_broadcast(known), "geo_id", "left")
    reason = F.coalesce(F.col("reason"),
                        F.when(F.col("_known").isNull(), F.lit("unknown station")))
    return (flagged.select(*run_column(flagged), "geo_id", "fetched_at", reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))
