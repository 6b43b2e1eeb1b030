"""Build test input rows and write them as Parquet. All names, addresses and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhour.sources.schemas import SCHEMAS

TOKEN = "PEGD"
VAULT = b"\x5a" * 20
SELECTOR = bytes.fromhex("29ae8114")

# Per-second growth factors, scaled by 1e27, for annual rates of 4%, 4.5% and 6%.
LOW_RATE = 1000000001243680656318820312
MID_RATE = 1000000001395766281313196627
HIGH_RATE = 1000000001847694957439350562

_id_counter = count(1_000_000)


def at(time: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(time).replace(tzinfo=UTC)
        if isinstance(time, str)
        else time
    )


def as_date(day: str | date) -> date:
    return date.fromisoformat(day) if isinstance(day, str) else day


def make_transfer(
    time, sender, receiver, amount, token=TOKEN, *, transfer_id=None, arrived=None
) -> dict:
    time = at(time)
    return {
        "transfer_id": next(_id_counter) if transfer_id is None else transfer_id,
        "block_time": time,
        "block_date": time.date(),
        "block_month": time.date().replace(day=1),
        "token_symbol": token,
        "from_owner": sender,
        "to_owner": receiver,
        "amount": amount,
        "ingested_at": at(arrived or time),
    }


def make_snapshot(
    day, address, balance, token=TOKEN, *, account_id=None, arrived=None
) -> dict:
    return {
        "day": as_date(day),
        "address": address,
        "token_symbol": token,
        "balance": balance,
        "account_id": next(_id_counter) if account_id is None else account_id,
        "ingested_at": at(arrived or at(str(day)) + timedelta(hours=25)),
    }


def encode_call_data(
    value: int, key: bytes = b"ssr", selector: bytes = SELECTOR
) -> bytes:
    return selector + key.ljust(32, b"\0") + value.to_bytes(32, "big")


def make_call(
    time, data, *, to=VAULT, success=True, trace_id=None, arrived=None
) -> dict:
    """Build a contract call trace. ``data`` is raw calldata, or an integer rate to encode as a rate-setting call."""
    time = at(time)
    return {
        "trace_id": next(_id_counter) if trace_id is None else trace_id,
        "block_time": time,
        "block_date": time.date(),
        "from_address": b"\x01" * 20,
        "to_address": to,
        "input": encode_call_data(data) if isinstance(data, int) else data,
        "success": success,
        "ingested_at": at(arrived or time),
    }


def make_payment(
    week, partner, paid, recipient="payee", *, payment_id=None, paid_at=None
) -> dict:
    return {
        "payment_id": next(_id_counter) if payment_id is None else payment_id,
        "week_start": as_date(week),
        "partner": partner,
        "recipient": recipient,
        "paid": paid,
        "paid_at": at(paid_at or at(str(week)) + timedelta(days=8)),
    }


def to_arrow(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        append_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_file(
    folder: str | Path, table_name: str, rows: Iterable[dict | tuple]
) -> None:
    """Atomically append a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(to_arrow(table_name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / file_name)


def read_rows(folder: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()
