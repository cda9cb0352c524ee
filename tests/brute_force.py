"""Brute-force reference implementations of the library's computations, in plain Python."""

import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, date, datetime
from itertools import product

from jobloom.schemas import RETAINED_POSTING_COLUMNS
from tests.support import read_rows


def parse_csv(text: str, multiline: bool) -> list[list[str]]:
    """Parse CSV with a character-level state machine."""
    records, fields, state = [], [""], "record start"
    for token in re.findall(r"(?s)\r\n|.", text.lstrip("\ufeff")):
        if token in ("\n", "\r\n") and not (multiline and state == "quoted"):
            if state != "record start":
                records.append(fields)
            fields, state = [""], "record start"
        elif state == "quoted":
            fields[-1] += "" if token == '"' else token
            state = "after quote" if token == '"' else state
        elif token == ",":
            fields.append("")
            state = "cell start"
        elif token == '"' and state != "plain":
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        else:
            fields[-1] += token
            state = "plain"
    return records if state == "record start" else [*records, fields]


def parse_csv_with_recovery(text: str) -> list[list[str]]:
    """Parse CSV field by field, allowing a quoted field to span lines only if it is properly closed."""
    records, fields, remaining = [], [], text
    while remaining or fields:
        line = re.match(r"(?s).*?(?=\r?\n|\Z)", remaining)[0]
        field = (
            re.match(r'"([^"]|"")*+"(?=,|\r?\n|\Z)', remaining)
            or re.match(r'("([^"]|"")*+"?)?+[^,]*', line)
        )[0]
        fields.append(field)
        remaining = remaining[len(field) :]
        if not remaining.startswith(","):
            records += parse_csv(",".join(fields), multiline=True)
            fields = []
        remaining = remaining[2:] if remaining.startswith("\r\n") else remaining[1:]
    return records


def parse_file(file_name: str, text: str) -> list[list[str]]:
    return parse_csv(text, multiline=file_name != "job_postings.csv")


def parse_named_records(file_name: str, text: str) -> list[dict]:
    """Parse a file into dicts keyed by header name and add ``last_processed_day``. Missing fields are None."""
    header, *records = parse_file(file_name, text) or [[]]
    rows = [
        {name: field for name, field in zip(header, fields) if field}
        for fields in records
    ]
    timestamps = [parse_utc_timestamp(row.get("last_processed_time")) for row in rows]
    return [
        defaultdict(
            lambda: None,
            row,
            last_processed_day=timestamp and timestamp.date().isoformat(),
        )
        for row, timestamp in zip(rows, timestamps)
    ]


def wide_rows(files: Iterable[tuple[str, str]]) -> list[tuple]:
    """Build the wide table rows from (file name, text) pairs."""
    feeds = defaultdict(list)
    for file_name, text in files:
        feeds[file_name] += parse_named_records(file_name, text)
    return [
        (
            *[
                posting[column]
                for column in (*RETAINED_POSTING_COLUMNS, "last_processed_day")
            ],
            *skills_and_summary,
        )
        for posting in feeds["job_postings.csv"]
        if (link := posting["job_link"])
        for skills_and_summary in product(
            [
                row["job_skills"]
                for row in feeds["job_skills.csv"]
                if row["job_link"] == link
            ],
            [
                row["job_summary"]
                for row in feeds["job_summary.csv"]
                if row["job_link"] == link
            ],
        )
    ]


def parse_utc_timestamp(text: str | None) -> datetime | None:
    pattern = (
        r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:\d\d)?)?"
    )
    try:
        parsed = datetime.fromisoformat(re.fullmatch(pattern, text)[0])
    except (TypeError, ValueError):
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def calendar_day(text: str | None) -> date | None:
    try:
        return date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", text)[0])
    except (TypeError, ValueError):
        return None


def read_archive_members(zip_bytes: bytes) -> list[tuple[str, bytes]] | None:
    """Return the name and content of each archive member, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive:
            return [(info.filename, archive.read(info)) for info in archive.infolist()]
    except zipfile.BadZipFile:
        return None


def extract_latest_members(data_dir: str) -> dict[tuple[str, str], tuple[int, bytes]]:
    """Return the latest version of each top-level CSV member, keyed by folder and file name."""
    archives = read_rows(data_dir, "scrape_archives")
    return {
        (archive["folder"], name): (archive["archive_id"], content)
        for archive in sorted(
            archives, key=lambda row: (row["received_at"], row["archive_id"])
        )
        for name, content in read_archive_members(archive["zip_bytes"]) or []
        if re.fullmatch(r"[^/\\]*\.csv", name)
    }


def skills_by_link(data_dir: str) -> dict[str, set[str]]:
    skills = defaultdict(set)
    for row in read_rows(data_dir, "posting_skills"):
        for skill in (row["job_skills"] or "").split(","):
            if row["job_link"] is not None and skill.strip(" "):
                skills[row["job_link"]].add(skill.strip(" ").lower())
    return dict(skills)


def summaries_by_link(data_dir: str) -> dict[str, str]:
    rows = [tuple(row.values()) for row in read_rows(data_dir, "posting_summaries")]
    return dict(
        sorted(
            (row for row in rows if None not in row),
            key=lambda row: (len(row[1]), row[1]),
        )
    )


def held_out_by_link(data_dir: str, holdout_start: date) -> dict[str, bool]:
    dates_by_link = defaultdict(list)
    for row in read_rows(data_dir, "postings"):
        dates_by_link[row["job_link"]] += filter(
            None, [calendar_day(row["first_seen"])]
        )
    return {
        link: min(dates, default=date.min) >= holdout_start
        for link, dates in dates_by_link.items()
        if link is not None
    }


def matches_pattern(pattern: str, text: str) -> bool:
    regex_parts = [{"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern]
    return bool(re.search("".join(regex_parts), text, re.DOTALL))


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[j + 1] + 1,
                    previous_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
