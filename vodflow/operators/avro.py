"""The Avro action contract: validation, rejects with a reason, files and message values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.avro.functions import to_avro

from vodflow.functions.jsonpack import one_object
from vodflow.functions.timeformats import with_activity_time
from vodflow.schemas import (ACTION_FIELDS, ACTION_SCHEMA, ACTION_TYPES, AVRO_ACTION_SCHEMA_JSON,
                             AVRO_REQUIRED_FIELDS)

# Field that receives the raw text of a line Spark's JSON parser rejects.
# Spark's built-in Avro file format, addressed by class so no extra package is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def with_contract_check(actions: DataFrame) -> DataFrame:
    """Add ``reason`` (first failing field in wire order, NULL when valid) and ``epoch_ms``.

    Required: territory, proposition, timestamp, actionType, sourceId, uuid, videoId not
    NULL (empty strings count as present); actionType one of the seven symbols,
    case-sensitive; timestamp in one of the fourteen layouts and a real instant.
    """
    df = with_activity_time(actions, "timestamp", "__layout", "__instant")
    reason = None
    for f in AVRO_REQUIRED_FIELDS:
        bad = F.col(f).isNull()
        if f == "timestamp":
            bad = bad | F.col("__instant").isNull()
        if f == "actionType":
            bad = bad | ~F.col(f).isin(*ACTION_TYPES)
        reason = F.when(bad, F.lit(f)) if reason is None else reason.when(bad, F.lit(f))
    return (df.withColumn("reason", reason)
              .withColumn("epoch_ms", F.unix_millis("__instant"))
              .drop("__layout", "__instant"))


def conform(checked: DataFrame) -> DataFrame:
    """Valid rows as Avro action records: timestamp becomes epoch milliseconds."""
    valid = checked.where(F.col("reason").isNull())
    return valid.select(*[F.col("epoch_ms").alias("timestamp") if c == "timestamp" else F.col(c)
                          for c in ACTION_FIELDS])


def rejects(checked: DataFrame, keep: list[str]) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(*keep, "reason")


def parse_action_lines(lines: DataFrame, keep: list[str] = ("file_path", "line_no")) -> DataFrame:
    """JSON action lines -> the 11 text fields; blank lines give nothing.

    Names match case-sensitively, other keys are ignored, a number or object given for
    a field becomes its JSON text, and a line that is not exactly one valid JSON object has
    every field NULL. The line is parsed once, inside a generator.
    """
    keep = list(keep)
    nonblank = lines.where(~F.col("value").rlike(r"^\s*\z"))
    return nonblank.select(*keep, F.inline(one_object(F.col("value"), ACTION_SCHEMA))).select(*keep, *ACTION_FIELDS)


def write_avro(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write action records as Avro files with the 11-field action schema."""
    (records.write.mode(mode).format(AVRO_FORMAT)
     .option("avroSchema", AVRO_ACTION_SCHEMA_JSON).save(path))


def read_avro(spark, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


# --- Avro binary encoding of one action record, as column expressions -------------------

def _varint_hex(z: Column, max_bytes: int) -> Column:
    """Hex text of the unsigned LEB128 bytes of a non-negative (zig-zag encoded) long."""
    parts = []
    for i in range(max_bytes):
        group = F.shiftrightunsigned(z, 7 * i)
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0
        byte = group.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        hexed = F.lpad(F.hex(byte), 2, "0")
        parts.append(hexed if i == 0 else F.when(group != 0, hexed).otherwise(F.lit("")))
    return F.concat(*parts)


def _zigzag(v: Column) -> Column:
    v = v.cast("long")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def avro_encode(records: DataFrame) -> DataFrame:
    """The Avro binary encoding of conformed action records (schema above, no header), as ``value``.

    Built in three projections so each step reads plain columns: the UTF-8 bytes of the
    text fields, then zig-zag lengths, timestamp and enum index, then the concatenated
    bytes. Lengths take at most five varint bytes and the timestamp ten.
    """
    optional = [c for c in ACTION_FIELDS if c not in AVRO_REQUIRED_FIELDS]
    texts = [c for c in ACTION_FIELDS if c not in ("timestamp", "actionType")]
    symbols = F.array(*[F.lit(x) for x in ACTION_TYPES])
    step1 = records.select(
        *[F.encode(F.col(c), "UTF-8").alias(f"b_{c}") for c in texts],
        _zigzag(F.col("timestamp")).alias("z_timestamp"),
        ((F.array_position(symbols, F.col("actionType")) - 1) * 2).alias("z_actionType"))
    step2 = step1.select("*", *[(F.octet_length(f"b_{c}").cast("long") * 2).alias(f"z_{c}") for c in texts])
    pieces = []
    for c in ACTION_FIELDS:
        if c == "timestamp":
            pieces.append(_varint_hex(F.col("z_timestamp"), 10))
        elif c == "actionType":
            pieces.append(_varint_hex(F.col("z_actionType"), 2))
        else:
            body = F.concat(_varint_hex(F.col(f"z_{c}"), 5), F.hex(F.col(f"b_{c}")))
            if c in optional:  # union index 0 (null) or 1 (string), zig-zag encoded
                body = F.when(F.col(f"b_{c}").isNull(), F.lit("00")).otherwise(F.concat(F.lit("02"), body))
            pieces.append(body)
    return step2.select(F.unhex(F.concat(*pieces)).alias("value"))


def avro_messages(records: DataFrame) -> DataFrame:
    """Key-less messages whose values are Avro action records."""
    if _to_avro_available(records.sparkSession):
        value = records.select(to_avro(F.struct(*[F.col(c) for c in ACTION_FIELDS]), AVRO_ACTION_SCHEMA_JSON)
                               .alias("value"))
    else:
        value = avro_encode(records)
    return value.select(F.lit(None).cast("binary").alias("key"), "value")


_TO_AVRO_PROBED: dict[str, bool] = {}


def _to_avro_available(spark) -> bool:
    """Whether the Avro SQL functions are deployed (they come with the spark-avro package).

    Probed once per application.
    """
    app = spark.sparkContext.applicationId
    if app not in _TO_AVRO_PROBED:
        try:
            schema = '{"type":"record","name":"p","fields":[{"name":"a","type":"string"}]}'
            spark.range(0).select(to_avro(F.struct(F.lit("x").alias("a")), schema)).collect()
            _TO_AVRO_PROBED[app] = True
        except Exception:
            _TO_AVRO_PROBED[app] = False
    return _TO_AVRO_PROBED[app]
