"""Small edge-case tables with nulls, duplicates, ties, hot keys and messy text.

All data is synthetic, including the corrupt files and archives.
"""

import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from jobloom.schemas import POSTING_COLUMNS
from tests.support import write_tables, zip_bytes

TIMES = [
    "2024-01-15 00:00:00+00",
    "2024-01-15T00:00:00Z",
    "2024-01-15 03:00:00.5+05:30",
    "2024-01-21 23:30:00-05:00",
    "2024-01-21 23:59:59.999999",
    "2024-02-10 23:59:59+00",
    "2024-02-11 00:00:00+00",
    "2024-03-01 12:00:00.123+01",
    "1969-12-31 23:59:59.5",
    "2024-02-30 10:00:00+00",
    "2024-01-19 24:00:00",
    "2024-01-19 10:00:00.1234567",
    "2024-01-19 10:00:00\n",
    " 2024-01-19 10:00:00",
    "2024-01-19",
    "pending",
    "",
    None,
]
DATES = [f"2024-01-{day:02}" for day in (1, 2, 4, 7, 8, 9, 23, 25)]
DATES += [
    "2024-02-11",
    "2024-02-12",
    "2024-02-14",
    "2024-13-01",
    "2024-1-5",
    "2024-01-05 ",
    "",
    None,
]
TITLES = [
    "Data Engineer",
    "Data Engineer",
    "Senior Data Engineer 🚀",
    "data engineer",
    " DATA ENGINEER ",
    "Data\nEngineer",
    "Data Analyst",
    "Data Analyst / Data Engineer",
    "Nurse 100% Day\\Night",
    "Nurse_2",
    "Chef",
    "Chéf",
    "正社員",
    "x" * 900,
    " ",
    "",
    None,
]
COMPANIES = ["O'Varrel Staffing"] * 5 + [
    "o'varrel  staffing, Inc.",
    "Acme",
    "ACME LLC",
    "Acme Ltd Inc",
]
COMPANIES += ["Inc", "Überall 24", "\U0001f680", "\uff5e", " ", "", None]
SKILLS = [
    "SQL",
    "sql",
    "Python",
    "Pythn",
    "Pythons",
    "Pithons",
    "ETL",
    "Communication",
    "Comunication",
]
SKILLS += [
    "data modeling",
    "data  modeling",
    "C",
    "C++",
    ".NET",
    "-",
    "Español",
    "Espanol",
    "日本語",
]
SKILLS += ["rocket 🚀", "rocket 🛰", "\tSQL", "line\nbreak", '"quoted"', "", " "]
SENTENCES = [
    "We use SQL, c++ and ASP.NET in the warehouse.",
    "Remote work - remote first. MySQL and .net welcome; data modeling too.",
    'Español or 日本語, "quoted" \\ text\r\nwith a line\nbreak and a rocket 🚀.',
    "Pay: $85,000 - $105,000 per year.",
    "Pay: $30 to $24.50 per hour, or $1,000,000 per year.",
    "A $5,000 bonus and $19.25 per hour.",
    "Pay: $19 per year.",
    "Pay: $61,000 per hour.",
    "$12,34 per year is no amount.",
    "Python3 𝐀sql etl",
]
SEARCH_PATTERNS = [
    "Data Engineer",
    "Data_Engineer",
    "Data%Engineer",
    "Senior%🚀",
    "",
    "%",
    "_",
    "___",
    "\\",
]
SEARCH_PATTERNS += [
    "100%",
    "y\\N",
    "e_2",
    "C",
    "Chf",
    "chef ",
    "Dta Enginer",
    "正員",
    "O'Neil",
    ".*",
    "zz",
    None,
]

POSTINGS_HEADER = ",".join(POSTING_COLUMNS)
POSTINGS_TEXTS = [
    f"{POSTINGS_HEADER}\n"
    'a,2024-01-21 23:30:00-05:00,t,t,f,"Cook, ""Head""", Acme ,"X, Y",2024-01-02,X,V,Cook,Lead,Onsite\n'
    '\nb,junk,t,t,f,"Split\ntitle",Acme\n \n""\nc,,"",,,5" nail\\,,,,,,,,,surplus\na',
    '\ufeff\r\n"job_title",rank,job_link\r\n"open,1,a\r\nlone\rreturn,-2,b\r\n"x"y"z,3.5,c\r\n\r\n',
    "job_link,first_seen,last_processed_time,flag,n\nd,2024-02-29,2024-01-01,TRUE,-1\n"
    "e,,2024-01-01T00:00:00Z,false,007\n",
    POSTINGS_HEADER,
    "\ufeff",
    "",
]
SKILLS_TEXTS = [
    'job_link,job_skills\na,"SQL, ""C"""\na,\nb,"one\r\n\r\ntwo"\r\n,orphan\nc\n',
    'job_skills,job_link,score\r\n"x\ny",c,1\r\nback\\,d,2,3\r\n"never closed\r\n',
]
SUMMARY_TEXTS = [
    f'job_link,job_summary\na,"{"long, " * 20_000}"\nb," edges "\nc,""\nd,"🚀\n\n"\nd,again',
    "job_summary,job_link\n"
    + "".join(f"text,many/{number}\n" for number in range(1_001)),
    "job_link,Job_Summary,\na,wrong header,\n",
]


def _random_posting(rng: random.Random, link: str | None) -> dict:
    flags = ["t", "t", "t", "f", "T", None]
    choices = {
        "last_processed_time": TIMES,
        "got_summary": flags,
        "got_ner": flags,
        "is_being_worked": flags,
        "job_title": TITLES,
        "company": COMPANIES,
        "job_location": [
            "Aby, RG",
            " Aby ,RG, Land",
            "Land",
            ",RG",
            *"BCDEFGH",
            " ",
            "",
            None,
        ],
        "first_seen": DATES,
        "search_city": ["Aby", None],
        "search_country": ["North", "North", "South", "", None],
        "search_position": ["Engineer", "Engineer", "Analyst", "Cook", "", None],
        "job_level": ["Entry", "Senior", "", None],
        "job_type": ["Onsite", "Hybrid", "Remote", "remote", None],
    }
    return {"job_link": link} | {
        name: rng.choice(values) for name, values in choices.items()
    }


def _random_skill_list(rng: random.Random) -> str | None:
    skills = rng.choices(SKILLS, k=rng.choice([0, 1, 2, 4, 6, 9, 14]))
    return None if rng.random() < 0.05 else rng.choice([",", ", "]).join(skills)


def _random_summary(rng: random.Random) -> str | None:
    text = " ".join(rng.sample(SENTENCES, rng.randint(1, 3)))
    return rng.choice([text] * 12 + ["", "  ", None])


def _random_visits(rng: random.Random, links: list[str | None]) -> list[tuple]:
    statuses = [
        "open",
        "open",
        "closed",
        "closed",
        "Closed",
        "connection closed",
        "",
        None,
    ]
    start = datetime(2024, 1, 1, tzinfo=UTC)
    times = [
        start + timedelta(days, -seconds)
        for days in (0, 3, 8, 24, 45)
        for seconds in (0, 1)
    ]
    checks = [
        (check_id, link, rng.choice(times), rng.choice(statuses))
        for check_id, link in enumerate(links)
    ]
    return checks + checks[:20]


def _make_archives() -> list[tuple]:
    feed_members = [
        ("job_postings.csv", POSTINGS_TEXTS[0]),
        ("job_skills.csv", SKILLS_TEXTS[0]),
        ("job_summary.csv", SUMMARY_TEXTS[0]),
    ]
    ignored_members = [
        (name, "x")
        for name in ("../up.csv", "in/side.csv", "a\\b.csv", "X.CSV", "notes.txt")
    ]
    uncompressed_zip = zip_bytes(
        *feed_members, ("notes.txt", "intact"), compression=zipfile.ZIP_STORED
    )
    archives = [
        ("one", 2, zip_bytes(*feed_members, *ignored_members)),
        ("one", 1, zip_bytes(("job_skills.csv", "older"), ("only-old.csv", "kept"))),
        ("one", 3, uncompressed_zip.replace(b"intact", b"broken")),
        ("two", 1, zip_bytes(("job_postings.csv", "loses the tie"))),
        (
            "two",
            1,
            zip_bytes(
                ("job_postings.csv", "first"), ("job_postings.csv", POSTINGS_TEXTS[1])
            ),
        ),
        (
            "../escape",
            1,
            zip_bytes(("job_skills.csv", SKILLS_TEXTS[1]), ("empty.csv", "")),
        ),
        (
            "",
            1,
            zip_bytes(
                (".csv", "a"), ("_é: %.csv", b"\xff\x00"), ("n" * 300 + ".csv", "b")
            ),
        ),
        ("bad", 1, uncompressed_zip[:-30]),
        ("bad", 1, b"not a zip"),
        ("bad", 1, b""),
        ("hollow", 1, zip_bytes()),
    ]
    return [
        (archive_id, folder, datetime(2024, 3, day, tzinfo=UTC), content)
        for archive_id, (folder, day, content) in enumerate(archives)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all eight tables. Each feed has its own hot ``job_link`` key, plus one shared by all three feeds."""
    rng = random.Random(seed)
    links = [f"job/{number}" for number in range(150)] + ["JOB/1", "job/1 ", "", None]

    def sample_links(hot_key: str) -> list[str | None]:
        return (
            rng.sample(links, 135)
            + rng.choices(links, k=40)
            + [hot_key] * 80
            + ["job/3"] * 20
        )

    postings = [_random_posting(rng, link) for link in sample_links("job/0")]
    rescrapes = [
        _random_posting(rng, link)
        for link in [*rng.choices(links, k=90), "new/1", "new/1", "new/2"]
    ]
    rescrapes += rng.choices(postings, k=30)
    rescrapes += [
        row | {"last_processed_time": rng.choice(TIMES)}
        for row in rng.choices(postings, k=40)
    ]
    start = datetime(2024, 3, 11, tzinfo=UTC)
    searches = [
        (
            number,
            start + timedelta(minutes=30 * rng.randrange(20)),
            rng.choice(SEARCH_PATTERNS),
            rng.choice(COMPANIES),
        )
        for number in range(200)
    ]
    texts = {"job_postings.csv": POSTINGS_TEXTS, "job_skills.csv": SKILLS_TEXTS}
    texts |= {"job_summary.csv": SUMMARY_TEXTS, "other.csv": ['a,"b\nc"\n1,"2\n3"\n']}
    files = [(name, text) for name, variants in texts.items() for text in variants]
    return write_tables(
        data_dir,
        postings=postings + postings[:10],
        posting_skills=[
            (link, _random_skill_list(rng)) for link in sample_links("job/1")
        ]
        + [("alone", "Solo")] * 2,
        posting_summaries=[
            (link, _random_summary(rng)) for link in sample_links("job/2")
        ],
        posting_rescrapes=[
            row | {"delivery_day": date(2024, 3, rng.randint(12, 14))}
            for row in rescrapes
        ],
        landed_files=[
            (file_id, f"feed-{file_id}", name, start, text)
            for file_id, (name, text) in enumerate(files)
        ],
        scrape_archives=_make_archives(),
        title_searches=searches + searches[:15],
        posting_checks=_random_visits(rng, [*links * 4, *sample_links("job/0")]),
    )
