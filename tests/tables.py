"""Folders of small line tables written for one test."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INBOX = "inbox/2021-03-01/b/orders.txt"


def write_tables(
    folder: Path, orders: list = (), products: list = (), texts: list = ()
) -> str:
    """Write the three line tables. An order is a line, or ``(line, arrived_at)``, or
    ``(line, arrived_at, file_path)``; products and texts are lines or ``(line, file_path)``.
    Line ids count from 0 for orders, 1000 for products and 2000 for texts."""
    rows = []
    for i, order in enumerate(orders):
        line, arrived, path = (*((order,) if isinstance(order, str) else order), *(None, None))[:3]
        moment = datetime.fromisoformat(arrived or "2021-03-01T00:00:00").replace(tzinfo=UTC)
        rows.append((i, path or INBOX, line, moment))
    stamp = pa.timestamp("us", tz="UTC")
    _write(folder / "order_lines.parquet", rows, [pa.int64(), pa.string(), pa.string(), stamp])
    for name, lines, first in (("product_lines", products, 1000), ("text_lines", texts, 2000)):
        pairs = [(x, f"{name}/a.txt") if isinstance(x, str) else x for x in lines]
        rows = [(first + i, path, line) for i, (line, path) in enumerate(pairs)]
        _write(folder / f"{name}.parquet", rows, [pa.int64(), pa.string(), pa.string()])
    return str(folder)


def _write(path: Path, rows: list[tuple], kinds: list[pa.DataType]) -> None:
    columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    names = ["line_id", "file_path", "line", "arrived_at"][: len(kinds)]
    pq.write_table(pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names), path)
