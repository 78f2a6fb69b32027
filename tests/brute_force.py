"""Brute-force reference implementations for results that are hard to express in SQL."""

import csv
import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from decimal import Decimal

import numpy as np

from sellerhouse.schemas import EXTRACT_SCHEMAS


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in the edge list to its connected component, as a frozenset."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return components


def fit_ridge_effects(cells: list[tuple], penalty: float) -> dict:
    """Fit per-level ridge effects to (level, control, n, total) cells via dense normal equations."""
    features = sorted({(factor, cell[factor]) for cell in cells for factor in (0, 1)})
    index = {feature: i for i, feature in enumerate(features)}
    matrix = penalty * np.eye(len(features))
    target = np.zeros(len(features))
    for level, control, n, total in cells:
        indices = [index[0, level], index[1, control]]
        matrix[np.ix_(indices, indices)] += n
        target[indices] += total
    solution = np.linalg.solve(matrix, target)
    return {name: solution[i] for (factor, name), i in index.items() if factor == 0}


def area_under_roc(labeled_scores: Iterable[tuple[bool | None, float]]) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs, ignoring unlabeled rows."""
    labeled_scores = list(labeled_scores)
    positive = np.array([score for label, score in labeled_scores if label is True])[
        :, None
    ]
    negative = np.array([score for label, score in labeled_scores if label is False])
    return (positive > negative).mean() + (positive == negative).mean() / 2


def parse_csv_rows(text: str | None) -> list[list[str]]:
    """Parse a file's header and records with the standard library CSV reader."""
    content = (text or "").removeprefix("\N{BYTE ORDER MARK}")
    return [row for row in csv.reader(io.StringIO(content, newline="")) if row]


def get_file_status(feed: str, text: str | None) -> str:
    """Classify a landed file as ``empty``, ``bad_header`` or ``ok``."""
    rows = parse_csv_rows(text)
    if not rows:
        return "empty"
    has_valid_header = feed in EXTRACT_SCHEMAS and all(
        rows[0].count(name) == 1 for name in EXTRACT_SCHEMAS[feed]
    )
    return "ok" if has_valid_header else "bad_header"


def parse_landed_records(files: Iterable[tuple], feed: str) -> Iterator[tuple]:
    """Yield (file ID, record number, reject reason, *typed values) from files with valid headers."""
    columns = EXTRACT_SCHEMAS[feed]
    for file_id, file_feed, _, text in files:
        if file_feed != feed or get_file_status(feed, text) != "ok":
            continue
        header, *records = parse_csv_rows(text)
        for record_number, record in enumerate(records, 1):
            reason = "field_count"
            values = [None] * len(columns)
            if len(record) == len(header):
                fields = dict(zip(header, record, strict=True))
                try:
                    reason, values = None, [
                        parse_field(fields[name], sql_type)
                        for name, sql_type in columns.items()
                    ]
                except ValueError:
                    reason = "bad_value"
            yield file_id, record_number, reason, *values


def parse_field(field: str, sql_type: str):
    """Parse a raw field as the given SQL type, raising ``ValueError`` if it is invalid."""
    if field == "" or sql_type == "string":
        return field or None
    if sql_type == "timestamp_ntz" and re.fullmatch(
        r"(?a)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", field
    ):
        return datetime(*map(int, re.split("[- :]", field)))
    if (
        sql_type == "int"
        and re.fullmatch(r"(?a)-?\d+", field)
        and -(2**31) <= int(field) < 2**31
    ):
        return int(field)
    if sql_type.startswith("decimal") and re.fullmatch(r"(?a)-?\d+(\.\d\d?)?", field):
        precision, scale = map(int, re.findall(r"\d+", sql_type))
        if abs(Decimal(field)) < 10 ** (precision - scale):
            return Decimal(field)
    raise ValueError(field)
