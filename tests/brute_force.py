"""Pure Python reference implementations of jobs SQL cannot express, written only for clarity."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

from labqc.schemas import FEED_COLUMNS, SAMPLE_FEED

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
DELIMITED_DATE_PATTERNS = [r"(\d{4})-(\d\d?)-(\d\d?)", r"(\d{4})/(\d\d?)/(\d\d?)"]
DATE_PATTERNS = [*DELIMITED_DATE_PATTERNS, r"(\d{4})(\d\d)(\d\d)"]
BOOLEAN_VALUES = {
    "true": True,
    "t": True,
    "1": True,
    "false": False,
    "f": False,
    "0": False,
}


def parse_file(content):
    """Parse a delivered CSV file into a trimmed header and records, with missing values as None."""
    buffer = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    lines = [[cell.strip(" ") for cell in line] for line in csv.reader(buffer) if line]
    records = [
        [None if cell in ("", "NA") else cell for cell in line] for line in lines[1:]
    ]
    return (lines[0] if lines else []), records


def parse_date(text, patterns):
    for pattern in patterns:
        if match := re.fullmatch(pattern, text, re.ASCII):
            try:
                return date(*map(int, match.groups()))
            except ValueError:
                return None
    return None


def parse_cell(text, dtype, table):
    if text is None or dtype == "string":
        return text
    if dtype == "boolean":
        return BOOLEAN_VALUES.get(text.lower())
    if dtype == "double":
        return float(text) if NUMBER_PATTERN.fullmatch(text) else None
    if dtype == "date":
        time_suffix = r"(?: \d\d:\d\d:\d\d)?" if table == SAMPLE_FEED else ""
        return parse_date(text, [pattern + time_suffix for pattern in DATE_PATTERNS])
    is_bigint = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_bigint else None


def iter_accepted_records(files, table):
    for file in files:
        header, records = parse_file(file["content"])
        if file["table_name"] == table and set(FEED_COLUMNS[table]) <= set(header):
            for record_no, record in enumerate(records, start=1):
                yield file["file_id"], record_no, dict(
                    zip(header, record, strict=False)
                )


def get_expected_feed_rows(files, table):
    columns = FEED_COLUMNS[table].items()
    return [
        (
            file_id,
            record_no,
            *(parse_cell(cells.get(name), dtype, table) for name, dtype in columns),
        )
        for file_id, record_no, cells in iter_accepted_records(files, table)
    ]


def cell_problems(files):
    type_labels = {
        "bigint": "integer",
        "double": "number",
        "date": "date",
        "boolean": "flag",
    }
    return [
        (file_id, record_no, name, table, type_labels[dtype], cells[name])
        for table, columns in FEED_COLUMNS.items()
        for file_id, record_no, cells in iter_accepted_records(files, table)
        for name, dtype in columns.items()
        if cells.get(name) is not None and parse_cell(cells[name], dtype, table) is None
    ]


def file_checks(files):
    first_file_ids = {}
    for file in sorted(files, key=lambda file: file["file_id"]):
        file_id = file["file_id"]
        table = file["table_name"]
        content = file["content"]
        header, records = parse_file(content)
        expected = set(FEED_COLUMNS.get(table, ()))
        missing = sorted(expected - set(header))
        extra = sorted(set(header) - expected)
        checks = {
            "unknown_table": not expected,
            "empty": not header,
            "missing_columns": missing,
        }
        status = next((name for name, failed in checks.items() if failed), "ok")
        ragged_count = sum(len(record) != len(header) for record in records)
        first_file_id = first_file_ids.setdefault((table, content), file_id)
        duplicate_of = (
            None if content is None or first_file_id == file_id else first_file_id
        )
        yield file_id, table, status, missing, extra, len(
            records
        ), ragged_count, duplicate_of


def type_drift(files):
    type_checks = {
        "none": lambda text: False,
        "flag": lambda text: text.lower() in ("true", "false", "t", "f"),
        "number": NUMBER_PATTERN.fullmatch,
        "date": lambda text: parse_date(text, DELIMITED_DATE_PATTERNS),
        "text": lambda text: True,
    }
    groups = defaultdict(dict)
    for file in files:
        header, records = parse_file(file["content"])
        for index, name in enumerate(header):
            cells = [
                record[index] for record in records if any(record[index : index + 1])
            ]
            inferred_type = next(
                dtype for dtype, check in type_checks.items() if all(map(check, cells))
            )
            groups[file["table_name"], name, inferred_type][file["file_id"]] = len(
                cells
            )
    return [
        (*key, len(counts), sum(counts.values()), min(counts))
        for key, counts in groups.items()
    ]


def delivery_summary(files):
    distinct_files = {
        (file["table_name"], file["content"]): file for file in files
    }.values()
    groups = defaultdict(list)
    for table, columns in FEED_COLUMNS.items():
        for file_id, _, *values in get_expected_feed_rows(distinct_files, table):
            row = dict(zip(columns, values, strict=True))
            month = row["test_date"] and row["test_date"].replace(day=1)
            failed = (
                row.get("error_code_list") is not None
                or (row.get("error_count") or 0) > 0
            )
            groups[table, row["country_code"], month].append((file_id, failed))
    return [
        (*key, len(dict(rows)), len(rows), sum(failed for _, failed in rows))
        for key, rows in groups.items()
    ]


def codes_of(sample):
    raw_codes = sample["error_code_list"]
    return set() if raw_codes is None else set(raw_codes.split(",")[:9])


def parse_plate_id(well):
    record_id = well["test_record_id"]
    return record_id and re.sub(r"\|\d+\Z", "", record_id)


def fails(well):
    return (well["error_count"] or 0) > 0


def group_wells_by_plate(wells):
    """Group wells by non-null plate ID, in feed order."""
    plates = defaultdict(list)
    for well in sorted(wells, key=lambda well: well["src_row"]):
        plates[parse_plate_id(well)].append(well)
    plates.pop(None, None)
    return plates


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def is_within_edit_distance(a, b, max_edits):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if a == b or max_edits == 0:
        return a == b
    return any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def frequent_itemsets(samples):
    baskets = [sorted(codes) for codes in map(codes_of, samples) if codes]
    counts = Counter(
        s for codes in baskets for n in range(1, 10) for s in combinations(codes, n)
    )
    frequent = {
        frozenset(s): n for s, n in counts.items() if n >= 3 and n * 500 >= len(baskets)
    }
    return [
        (
            ",".join(sorted(s)),
            len(s),
            n,
            n / len(baskets),
            not any(s < other for other in frequent),
        )
        for s, n in frequent.items()
    ]


def code_families(samples):
    tests_by_code = defaultdict(set)
    for index, sample in enumerate(samples):
        for code in codes_of(sample):
            tests_by_code[code].add(index)
    edges = [
        (a, b)
        for a, b in combinations(tests_by_code, 2)
        if (overlap := len(tests_by_code[a] & tests_by_code[b])) >= 3
        and overlap * 10 >= len(tests_by_code[a] | tests_by_code[b])
    ]
    return [
        (
            code,
            len(tests_by_code[code]),
            min(family),
            len(family),
            len(set().union(*map(tests_by_code.get, family))),
        )
        for code, family in connected_components(tests_by_code, edges).items()
    ]


def deduplicate_lookup(lookup, key):
    ordered = sorted(lookup, key=lambda entry: -entry["src_row"])
    return {entry[key]: entry for entry in ordered if entry[key] is not None}


def site_clusters(sites, instruments, wells):
    sites_by_id = deduplicate_lookup(sites, "supplier_site_id")
    names = {
        site_id: site["supplier_site_name"] for site_id, site in sites_by_id.items()
    }
    normalized = {
        site_id: "".join(filter(str.isalnum, (name or "").lower()))
        for site_id, name in names.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(normalized, 2)
        if normalized[a]
        and normalized[b]
        and is_within_edit_distance(normalized[a], normalized[b], 2)
    ]
    instruments_by_id = deduplicate_lookup(instruments, "instrument_id")
    results_by_site = defaultdict(list)
    for well in wells:
        results_by_site[
            instruments_by_id.get(well["instrument_id"], {}).get("supplier_site_id")
        ].append(fails(well))
    for site_id, cluster in connected_components(normalized, edges).items():
        cluster_results = [
            result for member in cluster for result in results_by_site[member]
        ]
        yield site_id, names[site_id], min(cluster), len(cluster), len(
            cluster_results
        ), sum(cluster_results)
