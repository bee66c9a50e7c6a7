"""Helpers for building small test tables and normalizing results for comparison."""

import datetime
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from termgrid.schema import FIELD_NAMES, TABLES, columns_of
from termgrid.sources.uploads import HEADER_LINE

INPUT_TABLES = [table for table in TABLES if table != "quality_issues"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timetable_row(**fields):
    """Return a valid synthetic timetable row, with ``fields`` overriding the defaults."""
    return {
        "curso": "Física",
        "unidade_execucao": "Ótica",
        "turno": "T1",
        "turma": "F1",
        "inscritos_no_turno": 20,
        "dia_da_semana": "Seg",
        "inicio": "09:00:00",
        "fim": "10:30:00",
        "dia": "06/10/2025",
        "caracteristicas_pedidas": None,
        "sala_aula": "A1",
        "lotacao": 30,
        "caracteristicas_reais": None,
    } | fields


def upload_file(rows, header=HEADER_LINE, fields=FIELD_NAMES, line_end="\n"):
    """Serialize ``rows`` to CSV bytes in the upload format."""

    def format_field(value):
        text = "" if value is None else str(value)
        if value == "" or any(character in text for character in ';"\r\n'):
            return '"' + text.replace('"', '""') + '"'
        return text

    lines = [
        header,
        *(";".join(format_field(row[name]) for name in fields) for row in rows),
    ]
    return "".join(line + line_end for line in lines).encode()


def write_table(path, table, rows):
    """Write rows (dicts, or tuples in column order) to Parquet. Missing values become null."""
    columns = columns_of(table)
    rows = [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows]

    def get_column(name, dtype):
        values = (row.get(name) for row in rows)
        return [str(v) if dtype == "string" and v is not None else v for v in values]

    arrays = {
        n: pa.array(get_column(n, dtype), _ARROW_TYPES[dtype])
        for n, dtype in columns.items()
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table in INPUT_TABLES:
        write_table(
            Path(data_dir) / f"{table}.parquet" / "0.parquet",
            table,
            tables.get(table, []),
        )
    return str(data_dir)


def read_table(data_dir, table):
    """Read a plain Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect(data_dir):
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def to_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def to_multiset(rows):
    """Convert a DataFrame, or tuple or dict rows, to a multiset for order-insensitive comparison."""
    rows = to_dicts(rows) if hasattr(rows, "toArrow") else rows
    return Counter(map(_to_comparable, rows))


def _to_comparable(value):
    if isinstance(value, dict):
        return _to_comparable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_comparable, value))
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime.datetime):
        return value.timestamp()
    return value
