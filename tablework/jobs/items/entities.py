"""Single-table design: multiple entity types in one keyed table, identified by key pattern."""

import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType

from tablework.functions import codec
from tablework.jobs.items.model import KEY, attribute
from tablework.session import run_concurrently
from tablework.sources.versioned import VersionedTable
from tablework.staging import stage, temporary_stages

OTHER = "other"


@dataclass(frozen=True)
class Entity:
    """The source rows, key templates and attributes of one entity type.

    ``keys`` maps pk, sk and any index keys to templates such as ``CLIENT#{c_custkey}``.
    The templates must produce a unique key for every row.
    """

    item_type: str
    rows: DataFrame
    keys: Mapping[str, str]
    attributes: Mapping[str, Column]

    def items(self) -> DataFrame:
        """Convert the rows that have a complete primary key to items."""
        columns = {name: build_key(template) for name, template in self.keys.items()}
        columns |= {"item_type": lit(self.item_type), **self.attributes}
        return self.rows.filter(self._has_key()).withColumns(columns).select(*columns)

    def unkeyed(self) -> DataFrame:
        """Return the rows with a null primary key component, serialised as JSON."""
        return self.rows.filter(~self._has_key()).select(
            lit(self.item_type).alias("item_type"),
            to_json(struct("*")).alias("source_row"),
        )

    def _has_key(self) -> Column:
        template = "".join(self.keys[name] for name in KEY)
        checks = [
            f"`{name}` IS NOT NULL"
            for _, name, _, _ in Formatter().parse(template)
            if name
        ]
        return expr(" AND ".join(checks) or "true")


@dataclass(frozen=True)
class EntityShape:
    """The key patterns and attribute schema of one entity type.

    ``pk`` and ``sk`` are templates such as ``CLIENT#{client}``. A placeholder matches any string,
    and all but the last are non-greedy. ``attributes`` maps each additional column to
    (attribute, type).
    """

    name: str
    pk: str
    sk: str
    attributes: Mapping[str, tuple[str, str]]

    def __post_init__(self):
        names = [*KEY, *(name for name, _ in self._key_parts()), *self.attributes]
        if len({name.lower() for name in names}) < len(names):
            raise ValueError(f"entity {self.name} names a column twice")

    def fits(self) -> Column:
        """Check whether both keys of an item fully match their templates."""
        conditions = (col(key).rlike(_key_pattern(getattr(self, key))) for key in KEY)
        return reduce(operator.and_, conditions)

    def rows(self, items: DataFrame) -> DataFrame:
        """Select the keys, parsed key components and typed attributes of already matched items."""
        parts = (part.alias(name) for name, part in self._key_parts())
        values = (
            codec.decode_text(attribute(source), DataType.fromDDL(data_type)).alias(
                name
            )
            for name, (source, data_type) in self.attributes.items()
        )
        return items.select(*KEY, *parts, *values)

    def _key_parts(self) -> Iterator[tuple[str, Column]]:
        for key in KEY:
            template = getattr(self, key)
            names = (name for _, name, _, _ in Formatter().parse(template) if name)
            for group, name in enumerate(names, start=1):
                yield name, regexp_extract(key, _key_pattern(template), group)


def build_key(template: str) -> Column:
    """Fill in the ``{column}`` placeholders of a key template; null if any such column is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(col(name).cast("string"))
    return concat(*parts)


def build_single_table(
    entities: Sequence[Entity], path: str, unkeyed_path: str
) -> VersionedTable:
    """Write all entities to one table, clustered by key to co-locate parents and children."""
    spark = entities[0].rows.sparkSession
    items = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (entity.items() for entity in entities),
    )
    unkeyed = reduce(DataFrame.unionByName, (entity.unkeyed() for entity in entities))
    table = VersionedTable(spark, path, cluster_by=KEY)
    quarantine = VersionedTable(spark, unkeyed_path)
    run_concurrently(
        spark, lambda: table.replace(items), lambda: quarantine.replace(unkeyed)
    )
    return table


@temporary_stages()
def split_single_table(
    items: DataFrame, shapes: Sequence[EntityShape], folder: str
) -> dict[str, VersionedTable]:
    """Write each item to the table of its first matching entity, overwriting existing tables.

    Unmatched items are written unchanged to the table ``other``. The input is read once and never
    shuffled, regardless of the number of entities.
    """
    builders = {shape.name: shape.rows for shape in shapes}
    builders[OTHER] = lambda unmatched: unmatched.select(items.columns)
    if len(builders) <= len(shapes) or not all(
        name.isidentifier() for name in builders
    ):
        raise ValueError(f"entities need distinct plain names, other than {OTHER}")
    entity = coalesce(*(when(shape.fits(), shape.name) for shape in shapes), lit(OTHER))
    partitioned = stage(items.withColumn("_entity", entity), partition_by=["_entity"])
    spark = items.sparkSession

    def write_entity(name: str) -> VersionedTable:
        entity_items = partitioned.filter(col("_entity") == name)
        return VersionedTable(spark, f"{folder}/{name}").replace(
            builders[name](entity_items)
        )

    tables = run_concurrently(
        spark, *(partial(write_entity, name) for name in builders)
    )
    return dict(zip(builders, tables, strict=True))


def _key_pattern(template: str) -> str:
    """Convert a template to a linear-time regex with one capture group per placeholder."""
    literals = [""]
    for literal, name, _, _ in Formatter().parse(template):
        literals[-1] += re.escape(literal)
        if name:
            literals.append("")
    prefix, *remaining = literals
    # Matching a separator's first occurrence always suffices, so atomic groups skip backtracking.
    groups = [f"(?>(.*?){separator})" for separator in remaining[:-1]]
    groups += [f"(.*){suffix}" for suffix in remaining[-1:]]
    return rf"(?s)\A{prefix}{''.join(groups)}\z"
