"""Strict reading of JSON documents held as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark's VARIANT holds no value of this many bytes or more.
LARGEST = 128 << 20
_END = "end of text"


def with_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with ``name``, the JSON value that is the whole of ``text``, and ``{name}_fault``.

    White space around the value is allowed, anything else beside it is not.  Where an object names a key
    twice, the later value counts.  Without a value, the fault is ``bad_json``, or ``too_large`` for a text
    that Spark cannot hold as one value; a null text has neither.
    """
    # Read by the optimizer when the query is planned, hence a setting of the session.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores what follows a value, so the text is parsed as the first of two elements.
    pair = f"{name}_pair"
    df = df.withColumn(pair, F.expr(f"try_parse_json(concat('[', `{text}`, ',\"{_END}\"]'))"))
    alone = F.try_variant_get(pair, "$[1]", "string") == _END
    df = df.withColumn(name, F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))).drop(pair)
    fault = F.when(F.octet_length(text) >= LARGEST, "too_large").otherwise("bad_json")
    return df.withColumn(f"{name}_fault", F.when(F.col(text).isNotNull() & F.col(name).isNull(), fault))
