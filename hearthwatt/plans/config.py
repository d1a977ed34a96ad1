"""Parse configuration messages, which describe a site's homes and their equipment.

They arrive on the same topics as the readings, in this format::

    {"info": true, "hogares": [{
        "hogar": "H-1",
        "cargas": [{"id": "D-1", "tipo": "nevera", "pot_max": 150}],
        "generador": {"presente": true, "id": "G-1", "pot_max": 3000},
        "bateria": {"presente": true, "id": "B-1", "capacidad": 5000},
        "sombras": ["muro norte", {"id": "S-1"}]}]}

``hogares`` lists homes, ``cargas`` their loads (devices) and ``sombras`` the shades on the solar
``generador``. A value of the wrong type is treated as missing and does not affect other fields.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.json_values import (
    as_number,
    as_text,
    elements,
    extract_fields,
    is_truthy,
    tag_json_types,
)
from hearthwatt.jobs import job
from hearthwatt.model import ARRIVAL_ORDER, RECORD_KEY, STANDARD_TARIFFS
from hearthwatt.operators.keys import first_per_key
from hearthwatt.operators.skew import join_dimension
from hearthwatt.sources.scratch import materialize_table
from hearthwatt.sources.topics import Topics

HOME = "home"
DEVICE = "device"
GENERATOR = "generator"
BATTERY = "battery"
SHADE = "shade"
ONE_PER_HOME = (GENERATOR, BATTERY)
EQUIPMENT = (DEVICE, *ONE_PER_HOME)
ALL_KINDS = (HOME, *EQUIPMENT, SHADE)

ANNOUNCEMENT_ORDER = (*ARRIVAL_ORDER, "home_pos", "item_pos")

# Required columns for each kind of announcement, mapped to their JSON field paths.
REQUIRED_FIELDS = {
    HOME: {"item_id": "hogar"},
    DEVICE: {
        "item_id": "cargas.id",
        "label": "cargas.tipo",
        "amount": "cargas.pot_max",
    },
    GENERATOR: {"item_id": "generador.id", "amount": "generador.pot_max"},
    BATTERY: {"item_id": "bateria.id", "amount": "bateria.capacidad"},
}


def may_be_config() -> Column:
    """Return a cheap prefilter on ``payload`` that matches all configuration messages and very few readings."""
    text = F.col("payload").cast("string")
    # The key's letters may be Unicode-escaped; their escapes all start with \u006 or \u007.
    return text.contains("hogares") | text.contains("\\u006") | text.contains("\\u007")


def extract_config_entries() -> Column:
    """Return the ``hogares`` entries, or null if ``payload`` is not a configuration message."""
    return _parse_config_payload(elements)


def _parse_config_payload(parse_entries: Callable[[Column], Column]) -> Column:
    """Apply ``parse_entries`` to the type-tagged ``hogares`` array if ``payload`` is a configuration message."""

    def parse_if_valid(message: Column) -> Column:
        return F.when(
            (message["info"] == "true") & message["hogares"].startswith("["),
            parse_entries(message["hogares"]),
        )

    message = extract_fields(
        tag_json_types(F.col("payload").cast("string")), "info", "hogares"
    )
    # Wrap the message in a single-element array so that Spark parses it only once.
    return F.when(may_be_config(), F.transform(F.array(message), parse_if_valid)[0])


def _get_raw_config_messages(records: DataFrame) -> DataFrame:
    """Return deduplicated configuration messages with their entries as an unparsed string in ``listed``."""
    candidates = (
        records.filter(may_be_config()).select(*ARRIVAL_ORDER, "payload").distinct()
    )
    raw_entries = F.explode(F.array(_parse_config_payload(lambda text: text))).alias(
        "listed"
    )
    return candidates.select(*ARRIVAL_ORDER, raw_entries).filter(
        F.col("listed").isNotNull()
    )


def parse_config_messages(records: DataFrame) -> DataFrame:
    """Return deduplicated configuration messages with their arrival metadata and ``entries``."""
    return _with_entries(_get_raw_config_messages(records))


def get_first_config_messages(records: DataFrame) -> DataFrame:
    """Return the first configuration message per topic. Entries are parsed only for these messages."""
    return _with_entries(
        first_per_key(_get_raw_config_messages(records), ["topic"], ARRIVAL_ORDER)
    )


def _with_entries(messages: DataFrame) -> DataFrame:
    return messages.select(
        *ARRIVAL_ORDER, F.explode(F.array(elements("listed"))).alias("entries")
    )


def parse_home_entries(messages: DataFrame) -> DataFrame:
    """Explode each message into one typed row per home entry.

    ``generator`` and ``battery`` are null unless flagged as present. The battery and shades are ignored
    if no generator is present. Tariffs are assigned round-robin by position in the list.
    """
    entry_fields = extract_fields(
        "entry", "hogar", "cargas", "generador", "bateria", "sombras"
    )
    has_generator = is_truthy("generador.presente")
    has_battery = has_generator & is_truthy("bateria.presente")
    tariff_names = F.array(*(F.lit(name) for name, _, _ in STANDARD_TARIFFS))
    return (
        messages.select(
            *ARRIVAL_ORDER, F.posexplode("entries").alias("home_pos", "entry")
        )
        .select(*ARRIVAL_ORDER, "home_pos", F.inline(F.array(entry_fields)))
        .withColumns(
            {
                "cargas": F.transform(
                    elements("cargas"),
                    lambda load: extract_fields(load, "id", "tipo", "pot_max"),
                ),
                "generador": extract_fields("generador", "presente", "id", "pot_max"),
                "bateria": extract_fields("bateria", "presente", "id", "capacidad"),
                "sombras": F.transform(elements("sombras"), _extract_shade_label),
            }
        )
        .select(
            *ARRIVAL_ORDER,
            "home_pos",
            as_text("hogar").alias("home_id"),
            tariff_names[F.col("home_pos") % len(STANDARD_TARIFFS)].alias(
                "tariff_name"
            ),
            F.transform("cargas", _parse_load).alias("loads"),
            F.when(
                has_generator, _parse_unit("generador.id", "generador.pot_max")
            ).alias(GENERATOR),
            F.when(has_battery, _parse_unit("bateria.id", "bateria.capacidad")).alias(
                BATTERY
            ),
            F.when(
                has_generator,
                F.transform("sombras", lambda label: as_text(label, spaced=True)),
            )
            .otherwise(F.array())
            .alias("shades"),
        )
    )


def _parse_load(load: Column) -> Column:
    return F.struct(
        as_text(load["id"]).alias("id"),
        as_text(load["tipo"]).alias("type"),
        as_number(load["pot_max"]).alias("amount"),
    )


def _parse_unit(id_col: str, amount_col: str) -> Column:
    return F.struct(as_text(id_col).alias("id"), as_number(amount_col).alias("amount"))


def _extract_shade_label(shade: Column) -> Column:
    """Return the first truthy value of a shade's ``id`` and ``tipo``, falling back to the shade itself.

    The JSON literals true, false and null are labelled True, False and None.
    """
    fields = extract_fields(shade, "id", "tipo")
    label = F.get(
        F.filter(F.array(fields["id"], fields["tipo"]), lambda value: is_truthy(value)),
        0,
    )
    return (
        F.when(shade.startswith("{"), F.coalesce(label, shade))
        .when(shade == "true", '"True')
        .when(shade == "false", '"False')
        .otherwise(F.coalesce(shade, F.lit('"None')))
    )


def extract_announcements(
    messages: DataFrame, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Flatten messages into one row per announced item of the given ``kinds``.

    ============  ==================  ==============  ===========  ========
    kind          item_pos            item_id         label        amount
    ============  ==================  ==============  ===========  ========
    home          0                   home id         tariff name
    device        0-based position    device id       device type  rated W
    generator     0                   generator id                 rated W
    battery       0                   battery id                   Wh
    shade         1-based index       generator id    shade label
    ============  ==================  ==============  ===========  ========
    """

    def build_item(
        kind: str,
        position: Column | int,
        item_id: Column,
        label: Column | None,
        amount: Column | None,
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.lit(position).alias("item_pos"),
            item_id.alias("item_id"),
            F.lit(label).cast("string").alias("label"),
            F.lit(amount).cast("double").alias("amount"),
        )

    def build_item_array(kind: str) -> Column:
        if kind == HOME:
            return F.array(
                build_item(kind, 0, F.col("home_id"), F.col("tariff_name"), None)
            )
        if kind == DEVICE:
            return F.transform(
                "loads",
                lambda load, pos: build_item(
                    kind, pos, load["id"], load["type"], load["amount"]
                ),
            )
        if kind == SHADE:
            return F.transform(
                "shades",
                lambda label, pos: build_item(
                    kind, pos + 1, F.col("generator.id"), label, None
                ),
            )
        present_units = F.array_compact(F.array(kind))
        return F.transform(
            present_units,
            lambda unit: build_item(kind, 0, unit["id"], None, unit["amount"]),
        )

    return parse_home_entries(messages).select(
        *ARRIVAL_ORDER,
        "home_pos",
        "home_id",
        F.inline(F.concat(*map(build_item_array, kinds))),
    )


def missing_required_fields() -> Column:
    """Return the JSON paths of the required fields missing from an announcement."""
    checks = (
        F.when((F.col("kind") == kind) & F.col(name).isNull(), path)
        for kind, required in REQUIRED_FIELDS.items()
        for name, path in required.items()
    )
    return F.array_compact(F.array(*checks))


def is_complete() -> Column:
    """Return whether an announcement has a ``home_id`` and all required fields."""
    return F.col("home_id").isNotNull() & (F.size(missing_required_fields()) == 0)


def get_first_announcements(announcements: DataFrame) -> DataFrame:
    """Deduplicate announcements, keeping the first per home, equipment id, or generator and shade index."""
    keyed_announcements = announcements.withColumn(
        "shade_index", F.when(F.col("kind") == SHADE, F.col("item_pos"))
    )
    return first_per_key(
        keyed_announcements, ["kind", "item_id", "shade_index"], ANNOUNCEMENT_ORDER
    ).drop("shade_index")


def get_first_config_offsets(records: DataFrame) -> DataFrame:
    """Return the offset of each topic's first configuration message and the count of records ``skipped`` before it."""
    arrival_key = F.struct(*ARRIVAL_ORDER)
    entry_counts = parse_config_messages(records).select(
        "topic", arrival_key.alias("first"), F.size("entries").alias("entries")
    )
    first_configs = materialize_table(first_per_key(entry_counts, ["topic"], ["first"]))
    return (
        join_dimension(
            records.select(*ARRIVAL_ORDER),
            first_configs,
            ["topic"],
            "inner",
            spread_by=["msg_offset"],
        )
        .filter(arrival_key <= F.col("first"))
        .groupBy("first", "entries")
        .agg((F.count_distinct("partition_no", "msg_offset") - 1).alias("skipped"))
        .select(
            *(f"first.{name}" for name in (*RECORD_KEY, "arrived_at")),
            "entries",
            "skipped",
        )
    )


@job
def config_first_valid(spark: SparkSession, source: str) -> DataFrame:
    """Find the configuration message that the loader uses from each topic, and count the records before it."""
    return get_first_config_offsets(Topics(source).read(spark))


@job
def config_homes(spark: SparkSession, source: str) -> DataFrame:
    """List the home entries of every configuration message, with tariffs assigned by position."""
    return parse_home_entries(parse_config_messages(Topics(source).read(spark))).select(
        *RECORD_KEY,
        "home_pos",
        "home_id",
        "tariff_name",
        F.size("loads").alias("loads"),
        F.col(GENERATOR).isNotNull().alias("has_generator"),
        F.col(BATTERY).isNotNull().alias("has_battery"),
        F.size("shades").alias("shades"),
    )


@job
def config_equipment(spark: SparkSession, source: str) -> DataFrame:
    """List every announced device, generator and battery, including incomplete and duplicate entries."""
    return extract_announcements(
        parse_config_messages(Topics(source).read(spark)), EQUIPMENT
    ).select(
        *RECORD_KEY,
        "home_pos",
        "kind",
        "item_pos",
        "home_id",
        F.col("item_id").alias("equipment_id"),
        F.col("label").alias("device_type"),
        "amount",
    )


@job
def config_shades(spark: SparkSession, source: str) -> DataFrame:
    """List the index and label of every shade announced for a generator flagged as present."""
    return extract_announcements(
        parse_config_messages(Topics(source).read(spark)), [SHADE]
    ).select(
        *RECORD_KEY,
        "home_pos",
        F.col("item_pos").alias("shade_index"),
        F.col("item_id").alias("generator_id"),
        F.col("label").alias("shade_label"),
    )
