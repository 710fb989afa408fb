"""Raw chat-server lines and message-bus envelopes.

Chat lines arrive as IRC text (``:user!ident PRIVMSG #channel :text``);
the collector publishes each message as a relay envelope, a JSON object whose
``message`` member holds the chat event as a JSON string. These functions
parse, encode and decode both forms with built-in expressions (regular
expressions, ``to_json`` and the VARIANT JSON parser), so they run the same
way on batch tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import with_value
from murmur.operators.sequence import total_before
from murmur.runtime import cut_lineage

# ':' USER '!' ANY ' PRIVMSG #' CHANNEL ' :' TEXT, after one trailing line end
# is removed. USER has no '!', '@', space or ':'; ANY and CHANNEL have no
# space; TEXT is everything that follows, possibly empty.
CHAT_LINE = r"(?s)^:([^!@ :]+)!([^ ]*) PRIVMSG #([^ ]+) :(.*)\z"
# A decimal number, also with an exponent; casts alone would take '1.5d' and '0x1p3' too.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TRAILING_LINE_END = r"(?:\r\n|\n|\r)\z"


def strip_line_end(line) -> Column:
    return F.regexp_replace(line, F.lit(TRAILING_LINE_END), F.lit(""))


def parse_chat_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep chat messages and split them into user, channel and message.

    Keep-alive PINGs, greetings, numerics, JOINs, empty and cut lines do not
    have the message form and are dropped. The user name is the text before
    the first '!', so an '@' inside the message never extends it.
    """
    body = strip_line_end(F.col(line_col))
    parsed = lines.select("*", body.alias("_body")).filter(F.col("_body").rlike(CHAT_LINE))
    return parsed.select(
        *[c for c in lines.columns if c not in ("line", "channel")],
        F.regexp_extract("_body", CHAT_LINE, 3).alias("channel"),
        F.regexp_extract("_body", CHAT_LINE, 1).alias("username"),
        F.regexp_extract("_body", CHAT_LINE, 4).alias("message"),
    )


def reject_chat_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are not chat messages, with the reason they were dropped."""
    raw = F.col(line_col)
    body = strip_line_end(raw)
    reason = (
        F.when(raw.isNull(), "null line")
        .when(body == "", "empty line")
        .when(body.startswith("PING"), "keep-alive")
        .when(body.rlike(r"^:[^ ]+ [0-9]{3} "), "server numeric")
        .when(body.rlike(r"^:[^ ]+ JOIN "), "join")
        .when(body.contains(" PRIVMSG #"), "malformed message")
        .otherwise("not a chat message")
    )
    return lines.filter(raw.isNull() | ~body.rlike(CHAT_LINE)).select(
        *lines.columns, reason.alias("reason")
    )


def epoch_millis_double(ts) -> Column:
    """Epoch milliseconds of a timestamp as a double (fraction kept)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(ts.cast("timestamp")) / F.lit(1000.0)


def encode_envelopes(events: DataFrame, source: str = "chat") -> DataFrame:
    """Wrap chat events into relay envelopes keyed by channel.

    Input columns: seq, channel, ts, username, message, engagement. The
    event carries engagement as a decimal string and time as fractional
    epoch milliseconds, as the chat collector writes them. The envelope also
    has the line's number, so a text said twice is not taken for a redelivery.
    """
    event = F.to_json(
        F.struct(
            F.col("username").alias("username"),
            F.col("message").alias("message"),
            F.col("engagement").cast("string").alias("engagement"),
            epoch_millis_double("ts").alias("timestamp"),
            F.lit(source).alias("source"),
        )
    )
    value = F.to_json(F.struct(event.alias("message"), F.lit("1").alias("@version"), F.col("seq").alias("line")))
    return events.select("seq", F.col("channel").alias("key"), value.alias("value"))


def _variant_kind(v) -> Column:
    return F.schema_of_variant(v)


def decode_records(records: DataFrame) -> DataFrame:
    """Parse envelope values; adds the event fields and a reject reason.

    A record is valid when its value is a JSON object whose ``message`` is a
    string holding a JSON object E, and E.timestamp is a number or a string
    holding a decimal number.
    """

    def fields(env, event):
        msg = F.try_variant_get(env, "$.message", "variant")
        ts_v = F.try_variant_get(event, "$.timestamp", "variant")
        ts_kind = F.schema_of_variant(ts_v)
        ts_dec = F.try_variant_get(event, "$.timestamp", "decimal(38,6)")
        ts_str = F.try_variant_get(event, "$.timestamp", "string")
        ts_from_string = F.trim(ts_str).try_cast("decimal(38,6)")
        millis = (
            F.when(ts_kind.isin("STRING"), ts_from_string)
            .when(ts_kind.startswith("DECIMAL") | ts_kind.isin("DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT"), ts_dec)
            .cast("bigint")
        )
        eng_text = F.try_variant_get(event, "$.engagement", "string")
        eng = F.when(F.trim(eng_text).rlike(DECIMAL), F.trim(eng_text).try_cast("double"))
        eng = F.when(F.abs(eng) != F.lit(float("inf")), eng)
        reason = (
            F.when(F.col("value").isNull(), "null value")
            .when(env.isNull(), "value is not JSON")
            .when(~F.schema_of_variant(env).startswith("OBJECT"), "value is not a JSON object")
            .when(msg.isNull(), "no message member")
            .when(F.schema_of_variant(msg) != "STRING", "message is not a string")
            .when(event.isNull(), "message is not JSON")
            .when(~F.schema_of_variant(event).startswith("OBJECT"), "message is not a JSON object")
            .when(ts_v.isNull(), "no timestamp")
            .when(millis.isNull(), "timestamp is not a number")
        )
        return F.struct(
            reason.alias("reason"),
            millis.alias("_millis"),
            F.try_variant_get(event, "$.username", "string").alias("username"),
            F.try_variant_get(event, "$.message", "string").alias("message"),
            eng.alias("engagement"),
            F.try_variant_get(event, "$.source", "string").alias("source"),
            F.try_variant_get(env, "$.port", "int").alias("port"),
        )

    # Each of the two JSON texts is parsed once, however many fields are read.
    decoded = with_value(F.try_parse_json(F.col("value")), lambda env: with_value(
        F.try_parse_json(F.try_variant_get(env, "$.message", "string")), lambda event: fields(env, event)))
    return records.withColumn("_record", decoded).select(*records.columns, "_record.*")


def record_digest() -> Column:
    """32 bytes that tell records apart by key and value, for streams that remember what they have seen."""
    key = F.coalesce(F.concat(F.length("key"), F.lit(":"), "key"), F.lit("null"))
    return F.unhex(F.sha2(F.concat(key, F.coalesce("value", F.lit(""))), 256))


def decode_envelopes(envelopes: DataFrame, with_port: bool = False) -> DataFrame:
    """Canonical chat messages from bus records, redeliveries dropped.

    Records equal in (key, value) are one message; ``seq`` is their lowest
    offset. The de-duplication is a partial (map-side) aggregation, so a
    record redelivered many times never piles up in one task.
    """
    distinct = envelopes.groupBy("key", "value").agg(F.min("offset").alias("seq"))
    decoded = decode_records(distinct).filter(F.col("reason").isNull())
    cols = [
        "seq",
        F.col("key").alias("channel"),
        F.timestamp_millis(F.col("_millis")).alias("ts"),
        "username",
        "message",
        "engagement",
        "source",
    ]
    if with_port:
        cols.insert(1, "port")
    return decoded.select(*cols)


def envelope_rejects(envelopes: DataFrame) -> DataFrame:
    """Malformed records with offset, raw value and reason."""
    return (
        decode_records(envelopes)
        .filter(F.col("reason").isNotNull())
        .select("offset", "key", "value", "reason")
    )


def bus_health(envelopes: DataFrame) -> DataFrame:
    """Broken, redelivered and late bus records per channel and hour.

    A message arrives with its record of the lowest offset. Its lateness is
    how far its time lies behind the highest one that arrived before, anywhere
    on the bus; a watermark delay of the largest lateness loses no message.
    """
    hour = lambda c: F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)
    envelopes = envelopes.withColumn("kafka_ts", F.col("kafka_ts").cast("timestamp"))
    records = envelopes.groupBy("key", "value", hour(F.col("kafka_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("offset", "kafka_ts")).alias("first"))
    records = cut_lineage(decode_records(records).select("key", "value", "hour", "n", "first", F.col("_millis").alias("ts"), F.col("reason").isNull().alias("valid")))
    arrivals = records.filter("valid").groupBy("key", "value").agg(F.min("first").alias("first"), F.first("ts").alias("ts")).select(
        "key", "first.*", "ts")
    arrivals = total_before(arrivals, [], [F.col("kafka_ts"), F.col("offset")], "ts", "highest", "max")
    arrived = arrivals.groupBy(F.col("key").alias("_key"), hour(F.col("kafka_ts")).alias("_hour")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.median(F.unix_millis("kafka_ts") - F.col("ts")).alias("median_lag_ms"),
        F.max(F.greatest(F.col("highest") - F.col("ts"), F.lit(0))).alias("max_lateness_ms"))
    counts = records.groupBy("key", "hour").agg(F.sum("n").alias("n_records"), F.sum(F.when(F.col("valid"), 0).otherwise(F.col("n"))).alias("n_rejects"))
    messages = F.coalesce("n_messages", F.lit(0))
    return counts.join(arrived, F.col("key").eqNullSafe(F.col("_key")) & (F.col("hour") == F.col("_hour")), "left").select(
        F.col("key").alias("channel"), "hour", "n_records", messages.alias("n_messages"),
        (F.col("n_records") - F.col("n_rejects") - messages).alias("n_redelivered"), "n_rejects", "median_lag_ms", "max_lateness_ms")
