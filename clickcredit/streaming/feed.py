"""Parsing and de-duplicating lines of the live conversion feed.

Every feed line is one JSON object carrying an already attributed
conversion. A line is accepted when:

* it parses as a single JSON object with no repeated field;
* its fields are all among the six columns of the live table (missing ones are NULL);
* ``conversion_id``, ``user_pseudo_id`` and both channels are strings or null;
* ``conversion_at`` is an ISO-8601 date-time (read as UTC when it has no
  offset) or null;
* ``purchase_value`` is a JSON number, a string holding a plain decimal
  number, or null.

Anything else is rejected with a short reason, and rejected lines never stop
the feed. Age never causes rejection.

Parsing uses Spark's VARIANT type, so the JSON type of each field is known
exactly (a number and a string holding digits stay distinguishable) and the
whole check stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit import schemas

FIELDS = tuple(schemas.ATTRIBUTED_COLUMNS)
TEXT_FIELDS = ("conversion_id", "user_pseudo_id", "first_click_channel", "last_click_channel")

# ISO-8601 calendar date and time, optional fraction, optional offset.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"
# A plain decimal number written as text: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _type_of(v: Column, field: str) -> Column:
    """JSON type name of a field: STRING, BIGINT, DECIMAL(p,s), VOID (null), ...; NULL if absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _is_text_or_null(t: Column) -> Column:
    return t.isNull() | t.isin("STRING", "VOID")


def _is_number(t: Column) -> Column:
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def _utc_instant(text: Column) -> Column:
    with_zone = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(with_zone)


def _known_fields(body: Column, marker: Column) -> Column:
    """The six fields of a JSON object as one VARIANT, whatever other fields it has; NULL if it isn't one."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), marker, F.lit('"]')), "array<string>", strict)
    complete = (F.size(parts) == 2) & (parts[1] == marker)
    schema = ", ".join(f"{field} variant" for field in FIELDS) + ", _damaged string"
    fields = F.from_json(body, schema, {**strict, "columnNameOfCorruptRecord": "_damaged"})
    return F.when(complete & fields["_damaged"].isNull(), F.to_variant_object(fields.dropFields("_damaged")))


def parse_feed_lines(lines: DataFrame, ignore_unknown: bool = False) -> DataFrame:
    """Feed lines with the six parsed fields, ``accepted`` and a rejection ``reason``.

    ``lines`` has ``feed_offset``, ``received_at`` and ``body``. With ``ignore_unknown``, a line is
    judged as if it had none but the six known fields.
    """
    # The parser stops after the first value. Only if nothing follows the object is the marker second,
    # and no line can hold the checksum of itself.
    marker = F.md5("body")
    marked = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), marker, F.lit('"]')))
    complete = F.try_variant_get(marked, "$[1]", "string") == marker
    v = F.when(complete, F.try_parse_json(F.col("body")))
    keys = F.json_object_keys(F.col("body"))
    allowed = F.array(*[F.lit(f) for f in FIELDS])
    if ignore_unknown:
        v, keys = _known_fields(F.col("body"), marker), F.filter(keys, lambda key: key.isin(*FIELDS))
    types = {f: _type_of(F.col("_v"), f) for f in FIELDS}

    at_text = F.variant_get(F.col("_v"), "$.conversion_at", "string")
    amount_text = F.variant_get(F.col("_v"), "$.purchase_value", "string")
    at_type, amount_type = types["conversion_at"], types["purchase_value"]
    parsed_at = _utc_instant(at_text)
    amount = F.when(_is_number(amount_type), F.variant_get(F.col("_v"), "$.purchase_value", "double")).when(
        amount_type == F.lit("STRING"), F.try_variant_get(F.col("_v"), "$.purchase_value", "double")
    )

    at_ok = at_type.isNull() | (at_type == F.lit("VOID")) | (
        (at_type == F.lit("STRING")) & at_text.rlike(ISO_DATE_TIME) & parsed_at.isNotNull()
    )
    amount_ok = (
        amount_type.isNull()
        | (amount_type == F.lit("VOID"))
        | (_is_number(amount_type) & ~F.isnan(amount) & (F.abs(amount) < F.lit(float("inf"))))
        | ((amount_type == F.lit("STRING")) & amount_text.rlike(PLAIN_DECIMAL))
    )
    text_ok = None
    for f in TEXT_FIELDS:
        ok = _is_text_or_null(types[f])
        text_ok = ok if text_ok is None else text_ok & ok

    reason = (
        F.when(F.col("body").isNull() | F.col("_keys").isNull(), F.lit("not a JSON object"))
        .when(F.size("_keys") != F.size(F.array_distinct("_keys")), F.lit("repeated field"))
        .when(F.col("_v").isNull(), F.lit("not a JSON object"))
        .when(F.size(F.array_except("_keys", allowed)) > F.lit(0), F.lit("unknown field"))
        .when(~text_ok, F.lit("id or channel not text"))
        .when(~at_ok, F.lit("bad conversion time"))
        .when(~amount_ok, F.lit("bad amount"))
    )
    return (
        lines.withColumn("_v", v)
        .withColumn("_keys", keys)
        .withColumn("reason", reason)
        .select(
            "feed_offset",
            "received_at",
            "body",
            F.col("reason").isNull().alias("accepted"),
            "reason",
            F.variant_get(F.col("_v"), "$.conversion_id", "string").alias("conversion_id"),
            F.variant_get(F.col("_v"), "$.user_pseudo_id", "string").alias("user_pseudo_id"),
            F.when(at_ok, parsed_at).alias("conversion_at"),
            F.when(amount_ok, amount).alias("purchase_value"),
            F.variant_get(F.col("_v"), "$.first_click_channel", "string").alias("first_click_channel"),
            F.variant_get(F.col("_v"), "$.last_click_channel", "string").alias("last_click_channel"),
        )
    )


def split_rejected(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted lines with the six fields and the offset, rejected lines with a reason)."""
    parsed = parse_feed_lines(lines)
    accepted = parsed.where(F.col("accepted")).select("feed_offset", "received_at", *FIELDS)
    rejected = parsed.where(~F.col("accepted")).select("feed_offset", "received_at", "body", "reason")
    return accepted, rejected


def first_per_id(accepted: DataFrame, key: str = "conversion_id") -> DataFrame:
    """One line per non-NULL id, the one with the smallest offset; NULL-id lines all kept.

    The winner is picked with ``min`` of (offset, row), a partial aggregate, so a
    heavily resent id costs one small row per map task in the shuffle.
    """
    cols = [c for c in accepted.columns if c not in ("feed_offset", key)]
    keyed = accepted.where(F.col(key).isNotNull())
    winners = keyed.groupBy(key).agg(
        F.min(F.struct("feed_offset", *cols)).alias("_w")
    ).select(key, "_w.*")
    return winners.select(*accepted.columns).unionByName(accepted.where(F.col(key).isNull()))


def drop_redelivered(batch: DataFrame, stored_ids: DataFrame, key: str = "conversion_id") -> DataFrame:
    """Batch lines whose id was never stored and is not repeated earlier in the batch."""
    fresh = first_per_id(batch, key)
    return fresh.join(stored_ids.select(key).where(F.col(key).isNotNull()).distinct(), on=key, how="left_anti")


def rank_latest(df: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` rows with the latest ``conversion_at`` (NULL last, ties by id), ranked from 1.

    ``orderBy().limit()`` plans as a distributed top-k; the ranking window then
    runs over at most ``n`` rows.
    """
    order = [F.col("conversion_at").desc_nulls_last(), F.col("conversion_id").asc_nulls_last()]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)
