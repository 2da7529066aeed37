"""Declarative table model: columns, types, rules, keys and relationships.

A :class:`Schema` is plain metadata; no Spark job runs to build it.  Operators
read it to know which rules apply to which columns and in which order tables
load (parents before children).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Declared type names and their Spark types.  ``time`` is stored as fixed-width
# text (HH:mm:ss.fffffff) because Spark's time type stops at 6 fraction digits.
SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "decimal(10,2)": T.DecimalType(10, 2),
    "time": T.StringType(),
}


@dataclass(frozen=True)
class Col:
    """One declared column.

    ``max_len`` bounds text length ignoring trailing spaces; ``utf16`` says the
    bound counts UTF-16 code units (national types) rather than characters.
    ``raw`` marks a column that arrives as text and is converted on load.
    ``default`` is filled only when the column is omitted from the input.
    """

    name: str
    dtype: str
    nullable: bool = True
    max_len: int | None = None
    utf16: bool = True
    raw: bool = False
    default: object = None

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.dtype]

    @property
    def stored_type(self) -> T.DataType:
        """Type of the column as it arrives, before conversion."""
        return T.StringType() if self.raw else self.spark_type


@dataclass(frozen=True)
class Check:
    """A row condition; it fails only when it evaluates to FALSE.

    ``kind`` is one of ``exactly_one``, ``at_most_one``, ``contains``,
    ``in_set``, ``before_as_of``, ``after``, ``positive``, ``exact_length``
    and ``between``; ``arg`` carries its parameter.
    """

    name: str
    kind: str
    columns: tuple[str, ...]
    arg: object = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Col, ...]
    primary_key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def not_null(self) -> list[str]:
        """Declared non-null columns, primary-key columns included."""
        return [c.name for c in self.columns if not c.nullable or c.name in self.primary_key]

    @property
    def bounded(self) -> list[Col]:
        return [c for c in self.columns if c.max_len is not None]

    @property
    def raw_columns(self) -> list[Col]:
        return [c for c in self.columns if c.raw]

    def struct(self, stored: bool = False) -> T.StructType:
        """Declared schema; ``stored=True`` gives the schema of the raw input."""
        return T.StructType(
            [T.StructField(c.name, c.stored_type if stored else c.spark_type, True) for c in self.columns]
        )

    def text_key(self, name: str) -> bool:
        """Whether a key column is text, so it compares case- and trailing-space-insensitively."""
        return self.col(name).dtype == "string"


@dataclass(frozen=True)
class Schema:
    name: str
    tables: tuple[Table, ...] = field(default_factory=tuple)

    def __getitem__(self, name: str) -> Table:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [t.name for t in self.tables]

    def level(self, name: str) -> int:
        """Depth in the foreign-key graph; parents always sit at a lower level."""
        table = self[name]
        parents = [fk.parent for fk in table.foreign_keys if fk.parent != name]
        return 0 if not parents else 1 + max(self.level(p) for p in parents)

    def load_order(self, names: Iterable[str] | None = None) -> list[list[str]]:
        """Tables grouped by level, parents first, keeping declaration order."""
        chosen = list(names) if names is not None else self.names
        depth = {n: self.level(n) for n in chosen}
        return [[n for n in chosen if depth[n] == lvl] for lvl in sorted(set(depth.values()))]

    def edges(self, names: Iterable[str] | None = None) -> list[tuple[str, ForeignKey]]:
        """(child table, foreign key) for every edge whose ends are both in ``names``."""
        chosen = set(names) if names is not None else set(self.names)
        return [
            (t.name, fk)
            for t in self.tables
            if t.name in chosen
            for fk in t.foreign_keys
            if fk.parent in chosen
        ]

    def children(self, parent: str, names: Iterable[str] | None = None) -> list[tuple[str, ForeignKey]]:
        return [(child, fk) for child, fk in self.edges(names) if fk.parent == parent]

    @property
    def rule_count(self) -> int:
        """Declared rules: non-null, length, check, primary, unique and foreign keys."""
        return sum(
            len(t.not_null) + len(t.bounded) + len(t.checks) + 1 + len(t.unique) + len(t.foreign_keys)
            for t in self.tables
        )
