"""Generic star-schema builders: dimensions, fact, fact assembly by joins,
and the flat report that joins a fact back to its dimensions.

A dimension here is a projection of a keyed base table: one row per base
row, keyed by a copy of the base id.  Dimensions built this way are never
de-duplicated by value, so every fact row finds exactly one row in each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension table: its name, its key column and its other columns.

    ``columns`` pairs each output name with a function returning the column
    expression over the keyed base (functions, because a Column needs a
    running session).
    """

    name: str
    key: str
    columns: tuple[tuple[str, Callable[[], Column]], ...]

    @property
    def column_names(self) -> tuple[str, ...]:
        return (self.key, *[n for n, _ in self.columns])


@dataclass(frozen=True)
class StarSpec:
    """A star: the base id column, the dimensions and the fact layout.

    ``fact_columns`` lists the fact's columns in order; a name that is a
    dimension key becomes a copy of the base id, any other name is taken
    from the base as is.
    """

    id_col: str
    fact_name: str
    dimensions: tuple[DimensionSpec, ...]
    fact_columns: tuple[str, ...]

    @property
    def dimension_keys(self) -> dict[str, str]:
        return {d.key: d.name for d in self.dimensions}

    @property
    def table_names(self) -> tuple[str, ...]:
        return (*[d.name for d in self.dimensions], self.fact_name)

    def dimension(self, name: str) -> DimensionSpec:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(name)


def build_dimension(base: DataFrame, spec: DimensionSpec, id_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Project the keyed base onto one dimension (no shuffle), followed by its columns ``keep``."""
    return base.select(F.col(id_col).alias(spec.key), *[fn().alias(name) for name, fn in spec.columns], *keep)


def build_fact(base: DataFrame, star: StarSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Project the keyed base onto the fact table (no shuffle, no join), followed by its columns ``keep``."""
    keys = star.dimension_keys
    cols = []
    for name in star.fact_columns:
        if name in keys or name == star.id_col:
            cols.append(F.col(star.id_col).alias(name))
        else:
            cols.append(F.col(name))
    return base.select(*cols, *keep)


def join_fact(base: DataFrame, dimensions: Mapping[str, DataFrame], star: StarSpec) -> DataFrame:
    """Assemble the fact by inner-joining the keyed base to every separately
    stored dimension on base id = dimension key.

    Only each dimension's key is read.  All joins share the key, so after the
    first exchange the running result stays partitioned on it and each further
    join shuffles only the dimension side.
    """
    out = base
    for spec in star.dimensions:
        dim = dimensions[spec.name].select(F.col(spec.key))
        out = out.join(dim, out[star.id_col] == dim[spec.key], "inner")
    keys = star.dimension_keys
    return out.select(*[F.col(n) if n in keys or n == star.id_col else F.col(n) for n in star.fact_columns])


def star_report(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    star: StarSpec,
    columns: Sequence[tuple[str, str]],
) -> DataFrame:
    """Flat report: the fact inner-joined to every dimension on its own key.

    ``columns`` lists (table, column) pairs in output order; a fact row
    missing from any dimension is absent from the report.

    Where all keys equal the fact's id, which is how a star is published, all tables are
    joined on that id, so each is shuffled once.  One pass over the fact's keys finds out;
    a fact with any other key is linked key by key.
    """
    wanted: dict[str, list[str]] = {}
    for table, col in columns:
        wanted.setdefault(table, []).append(col)
    id_col = star.id_col
    names = [c for _, c in columns]
    own_id = F.least(*(F.col(key).eqNullSafe(F.col(id_col)) for key in star.dimension_keys))
    if fact.agg(F.bool_and(own_id)).first()[0] is False:
        return _linked_report(fact, dimensions, star, wanted).select(*names)
    out = fact.select(id_col, *wanted.get(star.fact_name, []))
    for spec in star.dimensions:
        dim = dimensions[spec.name].select(F.col(spec.key).alias(id_col), *wanted.get(spec.name, []))
        out = out.join(dim, id_col, "inner")
    return out.select(*names)


def _linked_report(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], star: StarSpec, wanted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """The fact joined to every dimension on a key of its own.

    Every dimension is joined to a narrow (fact id, key) projection of the
    fact, and the results are joined back on the fact id, which must be unique.
    Joining the wide running result on different keys would re-shuffle it each time.
    """
    id_col = star.id_col
    out = fact.select(id_col, *wanted.get(star.fact_name, []))
    for spec in star.dimensions:
        link = fact.select(F.col(id_col), F.col(spec.key).alias("_key"))
        dim = dimensions[spec.name].select(F.col(spec.key).alias("_key"), *wanted.get(spec.name, []))
        out = out.join(link.join(dim, "_key", "inner").drop("_key"), id_col, "inner")
    return out
