"""The source catalog: one entry per column with its declared type and keys.

A catalog has one row per column of each source table, so it is as large as
the schema, not the data; it is read once onto the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ColumnSpec:
    table_name: str
    column_name: str
    ordinal_position: int
    data_type: str
    udt_name: str
    char_max_len: int | None = None
    numeric_precision: int | None = None
    numeric_scale: int | None = None
    nullable: bool = True
    pk_position: int | None = None
    fk_table: str | None = None
    fk_column: str | None = None


@dataclass
class Catalog:
    columns: list[ColumnSpec] = field(default_factory=list)

    @classmethod
    def from_frame(cls, catalog: DataFrame) -> Catalog:
        names = set(ColumnSpec.__dataclass_fields__)
        rows = catalog.dropDuplicates(["table_name", "column_name"]).collect()
        specs = [ColumnSpec(**{k: v for k, v in r.asDict().items() if k in names}) for r in rows]
        specs.sort(key=lambda s: (s.table_name, s.ordinal_position))
        return cls(specs)

    def tables(self) -> list[str]:
        return sorted({c.table_name for c in self.columns})

    def table(self, name: str) -> list[ColumnSpec]:
        return [c for c in self.columns if c.table_name == name]

    def column(self, table: str, column: str) -> ColumnSpec | None:
        for c in self.columns:
            if c.table_name == table and c.column_name == column:
                return c
        return None

    def primary_key(self, table: str) -> list[str]:
        keyed = [c for c in self.table(table) if c.pk_position is not None]
        return [c.column_name for c in sorted(keyed, key=lambda c: c.pk_position)]

    def foreign_keys(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.fk_table is not None and c.fk_column is not None]

    def parents(self, table: str) -> set[str]:
        return {c.fk_table for c in self.table(table) if c.fk_table is not None}

    def to_rows(self) -> list[dict]:
        return [c.__dict__.copy() for c in self.columns]
