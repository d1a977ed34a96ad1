"""Line protocol formatting (``series fields time``) for bulk-loading points into time-series databases."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthwatt.functions.measures import finite_or_null

# Escape sequences for characters that would otherwise terminate a tag value or a line.
_TAG_ESCAPES = {
    ",": r"\,",
    "=": r"\=",
    " ": r"\ ",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}


def series_key(measurement: str, tags: Iterable[str]) -> Column:
    """Build the series key from the measurement and the tag columns, sorted by name. Empty tags are omitted."""
    tag_pairs = (
        F.when(F.col(tag) != "", F.concat(F.lit(f"{tag}="), _escape_tag(tag)))
        for tag in sorted(tags)
    )
    return F.concat_ws(",", F.lit(measurement), *tag_pairs)


def format_field_set(
    float_fields: Mapping[str, Column], integer_fields: Mapping[str, Column]
) -> Column:
    """Format fields as comma-separated ``name=value`` pairs. Non-finite floats cannot be encoded and are omitted."""
    return F.concat_ws(
        ",",
        *(
            F.concat(F.lit(f"{name}="), finite_or_null(value).cast("string"))
            for name, value in float_fields.items()
        ),
        *(
            F.concat(F.lit(f"{name}="), value.cast("string"), F.lit("i"))
            for name, value in integer_fields.items()
        ),
    )


def _escape_tag(tag: str) -> Column:
    text = F.col(tag)
    for character, escape in _TAG_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text
