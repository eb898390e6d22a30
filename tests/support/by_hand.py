"""Unoptimized reference implementations of the readers that process one file and one record at a time."""

import csv
import io
import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import count, pairwise, takewhile

NULL_MARKERS = {"", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}
STATEMENT_COLUMNS = [
    "data_lancamento",
    "data_contabil",
    "titulo",
    "descricao",
    "entrada",
    "saida",
    "saldo_do_dia",
]


def content(payload):
    """Return a deduplication key that is equal for payloads with the same content."""

    def to_hashable(value):
        if isinstance(value, dict):
            return frozenset((key, to_hashable(item)) for key, item in value.items())
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, list)
            else (type(value), value)
        )

    record = try_parse_json(payload, parse_float=Decimal, parse_int=Decimal)
    if not isinstance(record, dict):
        return payload
    return to_hashable(
        {key: value for key, value in record.items() if value is not None}
    )


def try_parse_json(text, **options):
    try:
        return json.loads(text, **options)
    except (TypeError, ValueError):
        return None


def filter_new_records(existing, incoming):
    """Deduplicate ``(origin, basename, payload)`` records by basename and content, yielding the first per new key."""
    seen = {(row.get("basename"), content(row["payload"])) for row in existing}
    for origin, basename, payload in sorted(incoming):
        if (basename, content(payload)) not in seen:
            seen.add((basename, content(payload)))
            yield origin, payload


def names(headers):
    columns = []
    for header in headers:
        normalized = re.sub("[ -]", "_", unicodedata.normalize("NFKD", header.lower()))
        base = re.sub("_+", "_", re.sub("[^a-z0-9_]", "", normalized)).strip("_")
        columns.append(
            next(
                name
                for n in count(1)
                if (name := f"{base}_{n}" if n > 1 else base) not in columns
            )
        )
    return columns


def build_sheet_grids(sheet_rows):
    grids = defaultdict(list)
    for row in sorted(sheet_rows, key=lambda row: row["row_no"]):
        grids[row["file_name"]].append((row["row_no"], row["cells"]))
    return grids


def find_header_index(grid):
    is_populated = [
        sum(bool(cell and cell.strip()) for cell in cells) >= 4 for _, cells in grid
    ]
    return next(
        (index for index, pair in enumerate(pairwise(is_populated)) if all(pair)), 0
    )


def records(grid):
    """Yield the row number and a column-to-value mapping for each data row with a value in a named column."""
    if not grid:
        return
    (_, header), *body_rows = grid[find_header_index(grid) :]
    data = [
        (row_no, dict(enumerate(cells)))
        for row_no, cells in takewhile(lambda row: set(row[1]) - {None}, body_rows)
    ]
    populated_titles = {
        title
        for i, title in enumerate(header)
        if any(cells.get(i) is not None for _, cells in data)
    } - {None}
    column_indices = [
        i
        for i, title in enumerate(header)
        if title in populated_titles and not title.strip().lower().startswith("unnamed")
    ]
    columns = dict(
        zip(column_indices, names(header[i] for i in column_indices), strict=True)
    )
    for row_no, cells in data:
        if record := {
            name: cells[i] for i, name in columns.items() if cells.get(i) is not None
        }:
            yield row_no, record


def parse_csv_records(text, delimiter):
    reader = csv.reader(
        io.StringIO((text or "").removeprefix("\ufeff"), newline=""),
        delimiter=delimiter,
    )
    return [cells for cells in reader if cells]


def parse_export_records(text):
    lines = ["".join(line.split('"')[::2]) for line in (text or "").split("\n")[:5]]

    def score_delimiter(delimiter):
        frequencies = Counter(
            line.count(delimiter) for line in lines if delimiter in line
        )
        return max(
            (
                (line_count, occurrences)
                for occurrences, line_count in frequencies.items()
            ),
            default=(0, 0),
        )

    rows = parse_csv_records(text, max(";,\t|", key=score_delimiter))
    return records(
        [
            (row_no, [None if cell in NULL_MARKERS else cell for cell in cells])
            for row_no, cells in enumerate(rows, 1)
        ]
    )


def parse_statement_entries(text):
    def parse_date(cell):
        try:
            return datetime.strptime(cell.strip(" "), "%d/%m/%Y").date()
        except (AttributeError, ValueError):
            return None

    def parse_amount(cell):
        normalized = (
            cell.replace(".", "").replace(",", ".") if cell and "," in cell else cell
        )
        return (
            float(normalized)
            if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", normalized or "")
            else None
        )

    rows = iter(parse_csv_records(text, ","))
    header = next(
        (cells for cells in rows if any("Data Lançamento" in cell for cell in cells)),
        [],
    )
    columns = names(re.sub(r"\(.*?\)", "", cell) for cell in header)
    for cells in rows if set(STATEMENT_COLUMNS) <= set(columns) else ():
        record = {
            name: cell.strip().strip('"')
            for name, cell in zip(columns, cells, strict=False)
            if cell.strip()
        }
        posting_date, booking_date, title, description, *amounts = map(
            record.get, STATEMENT_COLUMNS
        )
        credit, debit, balance = map(parse_amount, amounts)
        if parse_date(posting_date) and (credit, debit) != (None, None):
            yield parse_date(posting_date), parse_date(
                booking_date
            ), title, description, credit, debit, balance


def extract_service_records(api_pages):
    """Return the position, ID and value of each API record from successful runs."""
    requests = defaultdict(dict)
    for page in api_pages:
        requests[page["run_id"], page["entity"], page["window_no"]][
            page["page_no"]
        ] = page
    extracted, failed_runs = [], set()
    for (run_id, entity, window_no), pages in requests.items():
        for page_no in takewhile(
            pages.__contains__, [0] if entity == "lavanderias" else count()
        ):
            body = try_parse_json(pages[page_no]["body"])
            if pages[page_no]["http_status"] != 200 or not isinstance(body, list):
                failed_runs.add(run_id)
            if run_id in failed_runs or not body:
                break
            for pos, record in enumerate(body):
                raw_id = (
                    str(record.get("idVenda" if entity == "vendas" else "id"))
                    if isinstance(record, dict)
                    else ""
                )
                is_valid_id = (
                    re.fullmatch(r" *[+-]?\d+ *", raw_id) and abs(int(raw_id)) < 2**63
                )
                extracted.append(
                    (
                        (run_id, entity, window_no, page_no, pos),
                        int(raw_id) if is_valid_id else None,
                        record,
                    )
                )
    return [record for record in extracted if record[0][0] not in failed_runs]
