"""Splitting whole CSV files into records, run inside Spark tasks.

Only the standard library and pandas are used here, and the module is shipped
with the task by value, so executors need no copy of the package.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd

BOM = "\ufeff"  # byte-order mark
RECORD_FIELDS = ["file_name", "record_no", "header", "cells"]
BATCH_ROWS = 10_000


def _rows(content: str):
    csv.field_size_limit(sys.maxsize)
    text = content[1:] if content.startswith(BOM) else content
    return (r for r in csv.reader(io.StringIO(text, newline=""), strict=False) if r)


def split_file(name: str, content: str) -> Iterator[tuple]:
    """(file_name, record_no, header, cells) for each data record; blank lines skipped."""
    rows = _rows(content)
    header = next(rows, None)
    if header is None:
        return
    for no, cells in enumerate(rows, start=1):
        yield name, no, header, cells


def split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: file rows (file_name, content) to record rows."""
    for batch in batches:
        out = []
        for name, content in zip(batch["file_name"], batch["content"]):
            if content is None:
                continue
            out.extend(split_file(name, content))
            if len(out) >= BATCH_ROWS:
                yield pd.DataFrame(out, columns=RECORD_FIELDS)
                out = []
        if out:
            yield pd.DataFrame(out, columns=RECORD_FIELDS)


def header_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: file rows to (file_name, header); only the first record is parsed."""
    for batch in batches:
        out = []
        for name, content in zip(batch["file_name"], batch["content"]):
            if content is None:
                continue
            header = next(_rows(content), None)
            if header is not None:
                out.append((name, header))
        yield pd.DataFrame(out, columns=["file_name", "header"])
