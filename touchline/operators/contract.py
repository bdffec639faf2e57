"""Schema contracts: hold a DataFrame to a declared ``StructType``.

A column is *missing* when the declared schema has it and the data does not, *extra* in the
opposite case, and *mistyped* when both have it with different types. Nested struct fields
are compared field by field, named ``parent.child``. Nullability and column order are
ignored. ``conform`` raises on any problem and otherwise returns the columns in declared
order, so a later positional insert cannot swap columns.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType


class SchemaProblem(NamedTuple):
    column_name: str
    problem: str
    expected_type: str | None
    actual_type: str | None


class SchemaMismatch(ValueError):
    def __init__(self, name: str, problems: list[SchemaProblem]):
        self.problems = problems
        detail = "; ".join(
            f"{p.column_name}: {p.problem} (expected {p.expected_type}, found {p.actual_type})" for p in problems
        )
        super().__init__(f"{name} does not match its declared schema: {detail}")


def type_name(t: DataType) -> str:
    """Lower-case Spark SQL type name, e.g. ``bigint`` or ``struct<a:int>``."""
    return t.simpleString()


def schema_problems(actual: StructType, declared: StructType, prefix: str = "") -> list[SchemaProblem]:
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    out: list[SchemaProblem] = []
    for name, dtype in want.items():
        full = prefix + name
        if name not in have:
            out.append(SchemaProblem(full, "missing", type_name(dtype), None))
        elif isinstance(dtype, StructType) and isinstance(have[name], StructType):
            out.extend(schema_problems(have[name], dtype, full + "."))
        elif have[name] != dtype:
            out.append(SchemaProblem(full, "mistyped", type_name(dtype), type_name(have[name])))
    for name, dtype in have.items():
        if name not in want:
            out.append(SchemaProblem(prefix + name, "extra", None, type_name(dtype)))
    return out


def conform(df: DataFrame, declared: StructType, name: str = "DataFrame") -> DataFrame:
    """Check ``df`` against ``declared`` and return its columns in declared order."""
    problems = schema_problems(df.schema, declared)
    if problems:
        raise SchemaMismatch(name, problems)
    return df.select(*[df[f.name] for f in declared.fields])
