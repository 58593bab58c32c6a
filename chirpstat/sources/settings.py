"""Run parameters and the entity dictionary, read from their small tables.

Both tables are dimension tables of a handful of rows. They are read once per
job and turned into plain Python values that become literals in the plan, so
the counting stages need no join against them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstat.sources.tables import read_table

@dataclass(frozen=True)
class Preset:
    """Parameters of one analysis run."""

    name: str
    window_seconds: int
    slide_seconds: int
    top_k: int | None
    windows_reported: int
    entity_kind: str
    keywords: tuple[str, ...]
    watermark_seconds: int


@dataclass(frozen=True)
class Entity:
    """One tracked entity with the aliases that identify it in text."""

    entity: str
    kind: str
    aliases: tuple[str, ...]
    label: str


def preset_from_table(presets: DataFrame, name: str) -> Preset:
    """The preset row called ``name``."""
    rows = presets.where(F.col("preset") == name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one preset named {name!r}, found {len(rows)}")
    r = rows[0]
    if r["slide_seconds"] != r["window_seconds"]:
        raise ValueError("only tumbling windows are supported: slide must equal window size")
    return Preset(name=r["preset"], window_seconds=int(r["window_seconds"]),
                  slide_seconds=int(r["slide_seconds"]),
                  top_k=None if r["top_k"] is None else int(r["top_k"]),
                  windows_reported=int(r["windows_reported"]), entity_kind=r["entity_kind"],
                  keywords=tuple(r["keywords"]), watermark_seconds=int(r["watermark_seconds"]))


# Settings already read, per session, folder and key. Both tables are small
# dimension tables that change between runs, not during one; ``refresh=True``
# reads them again.
_READ: dict[tuple, object] = {}


def _cached(spark: SparkSession, key: tuple, refresh: bool, read):
    full = (spark.sparkContext.applicationId, *key)
    if refresh or full not in _READ:
        _READ[full] = read()
    return _READ[full]


def load_preset(spark: SparkSession, base: str, name: str, refresh: bool = False) -> Preset:
    """Read the preset ``name`` from the ``run_presets`` table under ``base``."""
    return _cached(spark, ("preset", base, name), refresh,
                   lambda: preset_from_table(read_table(spark, base, "run_presets"), name))


def entities_from_table(entities: DataFrame, kind: str | None = None) -> list[Entity]:
    """Dictionary rows, optionally of one kind, ordered by ``entity_id``."""
    if kind is not None:
        entities = entities.where(F.col("kind") == kind)
    rows = (entities.select("entity_id", "entity", "kind", "aliases", "label")
            .orderBy("entity_id").collect())
    return [Entity(r["entity"], r["kind"], tuple(r["aliases"]), r["label"]) for r in rows]


def load_entities(spark: SparkSession, base: str, kind: str | None = None, refresh: bool = False) -> list[Entity]:
    """Read the tracked entities (of one kind, if given) under ``base``."""
    return list(_cached(spark, ("entities", base, kind), refresh,
                        lambda: entities_from_table(read_table(spark, base, "watch_entities"), kind)))
