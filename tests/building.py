"""Helpers for building small input tables in tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from toolcast.sources.schemas import SCHEMAS

Rows = Iterable[Mapping[str, Any]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Omitted columns are null."""
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in re.findall(r"(\w+) (\w+(?:\(18,2\))?)", schema)
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from tuples."""
    names = make_arrow_table(schema, []).column_names
    return spark.createDataFrame(
        make_arrow_table(schema, (dict(zip(names, row, strict=True)) for row in rows)),
        schema,
    )


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every source table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_source_file(folder: Path, name: str, rows: Rows) -> None:
    """Append a Parquet file to a source table stored as a directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[name], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def make_tool_row(
    party_id: int | None, completed_at: str, price: str = "10", **columns: Any
) -> dict[str, Any]:
    """Build a ledger row for a hand tool."""
    timestamp = datetime.fromisoformat(completed_at)
    defaults = {
        "bpn": "F1",
        "guid": f"g{party_id}",
        "shopguid": "s",
        "shoppartyid": 900,
        "callday": 1,
        "linetype": "SALE",
    }
    item = {
        "item_sku": "T1",
        "family": "HT",
        "major": "WR",
        "item_price": Decimal(price),
    }
    return {
        "partyid": party_id,
        "completedate": timestamp,
        "loaddate": timestamp.date(),
        **defaults,
        **item,
        **columns,
    }


def device(party_id: int | None, completed_at: str, **columns: Any) -> dict[str, Any]:
    """Build a ledger row for a device."""
    return make_tool_row(
        party_id,
        completed_at,
        **{"family": "DI", "major": "PF", "base_model": "SOLUS", "tier": 3, **columns},
    )


def numbered(*rows: Mapping[str, Any]) -> list[dict[str, Any]]:
    """Add a sequential `idx` to ledger rows, starting at 1."""
    return [{"idx": idx, **row} for idx, row in enumerate(rows, start=1)]


def make_ledger(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    """Build a ledger DataFrame from rows created by `make_tool_row` and `device`."""
    schema = SCHEMAS["order_ledger"]
    return spark.createDataFrame(make_arrow_table(schema, numbered(*rows)), schema)


def make_order_tables(*days, name="Ada"):
    """Build source tables with one device sale per day, all to the same synthetic technician."""
    active = {"client_key": "F1", "isdeleted": 0}
    header = {**active, "custidclientguid": "tech", "orderstatus": 10, "ordertypeid": 4}
    line = {
        **active,
        "partnumber": "D1",
        "quantity": 1,
        "serialnumber": "abc 123456789 USED",
    }
    technician = {
        "custtypeid": 4,
        "shopref": "shop",
        "birthdate": "1990-01-01",
        "addr_isdeleted": 0,
    }
    return {
        "order_headers": [
            {**header, "clientguid": day, "completedate": datetime.fromisoformat(day)}
            for day in days
        ],
        "order_lines": [
            {**line, "clientguid": day, "orderidclientguid": day} for day in days
        ],
        "order_line_types": [
            {**active, "orderdetailid": day, "linetypeid": 1} for day in days
        ],
        "accounts": [
            {
                **active,
                **technician,
                "clientguid": "tech",
                "name1": name,
                "name2": "Lee",
            },
            {**active, "clientguid": "shop", "custtypeid": 3, "shoptype": "Body"},
        ],
        "item_catalog": [
            {
                "item": "D1",
                "line": "DIPF07",
                "curr_item_price": Decimal(9),
                "base_model": "ZEUS",
            }
        ],
        "franchises": [{"client_key": "F1", "company": "387"}],
        "party_links": [{"clientkey": "F1", "clientguid": "tech", "partyid": 5}],
        "purchase_export": [{"user_id": "F1-tech", "timestamp_ms": 1293840000000}],
    }
