"""Naive reference implementations for tests: easy to verify, but too slow for real data."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from decimal import Decimal, InvalidOperation
from functools import cache

from coldledger import presets, schemas
from coldledger.sources import xlsx


def one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) - len(shorter) == 1 and any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def lcs_length(left: str, right: str) -> int:
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for index, b in enumerate(right):
            row.append(
                prev_row[index] + 1 if a == b else max(row[index], prev_row[index + 1])
            )
    return row[-1]


def components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def greedy_picks(rows: list[set], limit: int) -> list[tuple[str, int]]:
    selected = []
    while len(selected) < limit and any(rows):
        counts = Counter(item for row in rows for item in row)
        selected.append(min(counts.items(), key=lambda pair: (-pair[1], pair[0])))
        rows = [row for row in rows if selected[-1][0] not in row]
    return selected


@cache
def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[index : index + 3] for index in range(len(text) - 2))


def trigram_similarity(left: str, right: str) -> float:
    overlap = len(_trigrams(left) & _trigrams(right))
    return overlap and overlap / (
        len(_trigrams(left)) + len(_trigrams(right)) - overlap
    )


@dataclass
class Delivery:
    id: int
    audit: tuple
    header: list[str] = field(default_factory=list)
    lines: dict[int, dict] = field(default_factory=dict)


def read_deliveries(workbooks: list[dict]) -> list[Delivery]:
    return [
        _parse_delivery(row["workbook_id"], row["file_path"], row["file_bytes"])
        for row in workbooks
    ]


def _parse_delivery(workbook_id: int, path: str, content: bytes) -> Delivery:
    def reject(status: str) -> Delivery:
        return Delivery(
            workbook_id, (workbook_id, path, status, None, None, None, None)
        )

    if not re.fullmatch(r"202[1-6]/[^/]+\.xlsx", path):
        return reject("skipped")
    try:
        rows = dict(xlsx.read_first_sheet(content))
    except xlsx.UnreadableWorkbookError:
        return reject("unreadable")
    header = [(title or "").strip(" ") for title in rows.get(8, [])]
    names = [presets.HEADER_NAMES.get(title) for title in header]
    column_indices = {
        name: names.index(name) for name in schemas.TRADE if name in names
    }
    if not column_indices:
        return reject("no_header")

    lines, quarantined = {}, 0
    for row_number, cells in rows.items():
        raw_values = {
            name: dict(enumerate(cells)).get(index)
            for name, index in column_indices.items()
        }
        if row_number > 8 and any(raw_values.values()):
            raw_values.setdefault("origin_country", "")
            values = {
                name: _parse_value(raw_values.get(name), dtype)
                for name, dtype in schemas.TRADE.items()
            }
            if any(
                values[name] is None
                for name in presets.REQUIRED_NUMBERS
                if name in column_indices
            ):
                quarantined += 1
            else:
                lines[row_number] = values
    missing_columns = ",".join(sorted(schemas.TRADE.keys() - column_indices))
    n_extra_columns = sum(
        title != "" and name not in schemas.TRADE for title, name in zip(header, names)
    )
    audit = (
        workbook_id,
        path,
        "ok",
        missing_columns,
        n_extra_columns,
        len(lines),
        quarantined,
    )
    return Delivery(workbook_id, audit, header, lines)


def _parse_value(text: str | None, dtype: str) -> object:
    if text is None or dtype == "string":
        return text
    try:
        return (int if dtype == "bigint" else float)(Decimal(text))
    except InvalidOperation:
        return None
