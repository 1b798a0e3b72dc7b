"""Strict parsers for text from external sources. Malformed input returns null and never fails a task."""

import re
import unicodedata
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    from_json,
    json_array_length,
    lit,
    pandas_udf,
    transform,
    when,
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def has_text(*columns: str) -> Column:
    """Return true if all the columns are non-null and non-empty, otherwise false."""
    return reduce(
        and_,
        (col(name).isNotNull() & (col(name).cast("string") != "") for name in columns),
    )


def whole_number(text: Column) -> Column:
    """Parse 1 to 10 ASCII digits as a long, returning null for any other text."""
    return when(text.rlike(r"\A[0-9]{1,10}\z"), text.try_cast("long"))


def minute_time(text: Column) -> Column:
    """Parse `yyyy-M-d H:m` as a timestamp without time zone, returning null for other formats or invalid values."""
    well_formed = text.rlike(
        r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}\z"
    )
    return when(well_formed, text.try_cast("timestamp_ntz"))


def parse_json(text: Column, data_type: str) -> Column:
    """Parse text as exactly one JSON document of `data_type`, returning null for anything else.

    `from_json` alone ignores content after the first value and accepts a single object as an array. The text is
    therefore parsed as a field value followed by a sentinel field, and also validated as the only element of an array.
    Trailing content that extends or closes one of these wrappers invalidates the other.
    """
    wrapped = concat(lit('{"value":'), text, lit(',"complete":true}'))
    parsed = from_json(wrapped, f"value {data_type}, complete boolean", _STRICT_JSON)
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    # Bind the struct to a lambda variable via a one-element array, so the text is parsed once for both fields.
    value = transform(
        array(parsed), lambda document: when(document["complete"], document["value"])
    )[0]
    return when(is_single_value, value)


def is_object_array(records: Column) -> Column:
    """Return true if a parsed JSON array of objects is non-null and has no null elements."""
    return records.isNotNull() & forall(records, lambda record: record.isNotNull())


def fold_name(name: Column) -> Column:
    """Normalize a name: apply Unicode NFC, convert to lower case, and collapse and trim whitespace.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct names only.
    """

    def normalize(text: str) -> str:
        return re.sub(
            r"[ \t\r\n]+", " ", unicodedata.normalize("NFC", text).lower()
        ).strip(" ")

    @pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.map(normalize, na_action="ignore")

    return normalize_names(name)
