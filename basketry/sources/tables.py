"""Reading tables and binding them to declared records.

Tables are files or folders, Parquet unless set otherwise, addressed by a base folder and a table name.
Reads go through ``spark.read`` so that Catalyst prunes columns (nested fields
included) and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.schemas import USER_RECORD


# Session setting that names the storage format of the tables, for tables that are not Parquet.
FORMAT_SETTING = "basketry.tables.format"
# Formats that hold no types of their own: the declared record gives them.
TEXT_FORMATS = ("json", "xml", "csv")


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``tables_dir`` (one file or folder per table, named after its format)."""
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every row and column of a stored table, in the table's own column order.

    Tables are Parquet unless the session sets ``basketry.tables.format`` to another format with types, such as ``orc``.
    """
    fmt = spark.conf.get(FORMAT_SETTING, "parquet")
    return spark.read.format(fmt).load(table_path(tables_dir, name, fmt))


def read_source(
    spark: SparkSession, fmt: str, name: str, options: dict[str, str] | None = None, record: T.StructType = USER_RECORD
) -> DataFrame:
    """Rows of a source in any storage format, bound by column name to ``record``; further columns are ignored.

    ``name`` is a location, or the name of a catalog table under the format ``table``.
    """
    if fmt == "table":
        return bind_record(spark.table(name), record)
    reader = spark.read.format(fmt).options(**(options or {}))
    return bind_record((reader.schema(record) if fmt in TEXT_FORMATS else reader).load(name), record)


def scan_narrow(df: DataFrame, record: T.StructType) -> DataFrame:
    """Only the columns a narrower record names, with no filter."""
    return df.select(*record.fieldNames())


# Integral and floating types, each listed with the types it may widen to.
_WIDENS_TO = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType),
    T.ShortType: (T.IntegerType, T.LongType),
    T.IntegerType: (T.LongType,),
    T.FloatType: (T.DoubleType,),
}


class SchemaMismatch(ValueError):
    """A stored table cannot be bound to a declared record."""


def _check(stored: T.DataType, declared: T.DataType, path: str, problems: list[str]) -> None:
    if isinstance(declared, T.StructType):
        if not isinstance(stored, T.StructType):
            problems.append(f"{path}: stored {stored.simpleString()}, declared struct")
            return
        by_name = {f.name: f for f in stored.fields}
        for field in declared.fields:
            child = f"{path}.{field.name}" if path else field.name
            if field.name not in by_name:
                problems.append(f"{child}: missing")
            else:
                _check(by_name[field.name].dataType, field.dataType, child, problems)
        return
    if isinstance(declared, T.ArrayType):
        if not isinstance(stored, T.ArrayType):
            problems.append(f"{path}: stored {stored.simpleString()}, declared array")
            return
        _check(stored.elementType, declared.elementType, f"{path}[]", problems)
        return
    if isinstance(declared, T.MapType):
        if not isinstance(stored, T.MapType):
            problems.append(f"{path}: stored {stored.simpleString()}, declared map")
            return
        _check(stored.keyType, declared.keyType, f"{path}{{key}}", problems)
        _check(stored.valueType, declared.valueType, f"{path}{{value}}", problems)
        return
    if stored == declared:
        return
    if type(declared) in _WIDENS_TO.get(type(stored), ()):
        return
    problems.append(
        f"{path}: stored {stored.simpleString()} cannot be read as {declared.simpleString()}"
    )


def schema_problems(stored: T.StructType, declared: T.StructType) -> list[str]:
    """Why ``stored`` cannot bind to ``declared``: missing fields or narrowing casts."""
    problems: list[str] = []
    _check(stored, declared, "", problems)
    return problems


def bind_record(df: DataFrame, record: T.StructType = USER_RECORD) -> DataFrame:
    """Bind columns by name to a declared record, refusing missing fields and narrowing.

    Columns may be stored in any order (partition columns come back last, for
    example); nested struct fields bind by name as well.  Widening casts such as
    int to bigint are applied; anything else raises :class:`SchemaMismatch`
    before any data is read.
    """
    problems = schema_problems(df.schema, record)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.to(record)


def scan_typed(spark: SparkSession, path: str, record: T.StructType = USER_RECORD) -> DataFrame:
    """Read a stored table and bind it to ``record``."""
    return bind_record(spark.read.parquet(path), record)
