"""The raw source tables, their declared schemas and how to load them.

Each source is one Parquet dataset ``<source_dir>/<name>.parquet``. Jobs read them with the
declared schema, so nothing is inferred and only the columns a plan uses are scanned.
``source_catalog`` additionally checks every file schema against its declaration and fails on any
missing, extra or differently typed column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared schemas of the eight raw tables, in catalog order.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "pop_by_age": _schema(
        ("county", _S), ("tract", _S), ("year", _I), ("age", _I),
        ("malePopulation", _L), ("femalePopulation", _L), ("totalPopulation", _L),
    ),
    "revenue_monthly": _schema(
        ("county", _S), ("year", _I), ("month", _I), ("med_sales", _D), ("rec_sales", _D),
        ("med_blank_code", _S), ("rec_blank_code", _S), ("published_at", _TS),
    ),
    "tax_monthly": _schema(
        ("county", _S), ("year", _I), ("month", _I), ("med_tax_rev", _D), ("rec_tax_rev", _D),
        ("med_blank_code", _S), ("rec_blank_code", _S),
        ("med_remainderofstate_counties", _S), ("rec_remainderofstate_counties", _S),
        ("published_at", _TS),
    ),
    "personal_income": _schema(
        ("stateabbrv", _S), ("areatyname", _S), ("areaname", _S), ("area", _I),
        ("periodyear", _I), ("incdesc", _S), ("income", _L), ("incrank", _D), ("population", _D),
    ),
    "unemployment_rates": _schema(
        ("stateabbrv", _S), ("areatyname", _S), ("areaname", _S), ("area", _I),
        ("periodyear", _I), ("stfips", _I), ("areatype", _S), ("periodtype", _I),
        ("pertypdesc", _S), ("period", _I), ("adjusted", _I), ("prelim", _I), ("benchmark", _I),
        ("laborforce", _L), ("emplab", _L), ("unemp", _L), ("unemprate", _D),
    ),
    "license_cells": _schema(
        ("file_path", _S), ("row_no", _I), ("cells", T.ArrayType(_S, True)),
    ),
    "zip_pages": _schema(("page_url", _S), ("fetched_at", _TS), ("html", _S)),
    "county_shapes": _schema(
        ("shape_id", _S), ("name", _S), ("detailed_name", _S), ("state", _S),
        ("lons", T.ArrayType(_D, True)), ("lats", T.ArrayType(_D, True)),
    ),
}


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads one raw table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


def source_state(spark: SparkSession, source_dir: str, names: list[str]) -> str:
    """Letters and digits that change when a file of the raw tables ``names`` is added, changed or removed.

    Spark lists the files and combines a hash of each file's path, size and time; their content isn't read.
    """
    paths = [source_path(source_dir, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    of_file = F.xxhash64("path", "length", "modificationTime")
    return files.agg(F.concat(F.hex(F.bit_xor(of_file)), F.lit("n"), F.count("*").cast("string"))).first()[0]


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(
            _strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True
        )
    return dtype


def schema_mismatches(found: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences between a file schema and its declaration."""
    found_types = {f.name: _strip_nullability(f.dataType) for f in found.fields}
    declared_types = {f.name: _strip_nullability(f.dataType) for f in declared.fields}
    problems = [f"missing column {n}" for n in declared_types if n not in found_types]
    problems += [f"extra column {n}" for n in found_types if n not in declared_types]
    problems += [
        f"column {n} is {found_types[n].simpleString()}, declared {t.simpleString()}"
        for n, t in declared_types.items()
        if n in found_types and found_types[n] != t
    ]
    return problems


def load_checked(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads one raw table, failing unless its file schema equals the declaration."""
    path = source_path(source_dir, name)
    problems = schema_mismatches(spark.read.parquet(path).schema, SOURCE_SCHEMAS[name])
    if problems:
        raise ValueError(f"{name} at {path} does not match its declared schema: " + "; ".join(problems))
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


def register_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Loads every raw table against its schema and registers it as a temp view of its name."""
    tables = {}
    for name in SOURCE_SCHEMAS:
        df = load_checked(spark, source_dir, name)
        df.createOrReplaceTempView(name)
        tables[name] = df
    return tables


def source_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per raw table: its name and row count, after checking every schema.

    The counts are answered from Parquet footers, so this scans no data pages.
    """
    tables = register_sources(spark, source_dir)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionAll, counts)


SOURCE_CATALOG_SQL = """
SELECT 'pop_by_age' AS table_name, count(*)::BIGINT AS row_count FROM pop_by_age
UNION ALL SELECT 'revenue_monthly', count(*) FROM revenue_monthly
UNION ALL SELECT 'tax_monthly', count(*) FROM tax_monthly
UNION ALL SELECT 'personal_income', count(*) FROM personal_income
UNION ALL SELECT 'unemployment_rates', count(*) FROM unemployment_rates
UNION ALL SELECT 'license_cells', count(*) FROM license_cells
UNION ALL SELECT 'zip_pages', count(*) FROM zip_pages
UNION ALL SELECT 'county_shapes', count(*) FROM county_shapes
"""
