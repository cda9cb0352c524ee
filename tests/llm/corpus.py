"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "owner",
    "digest",
    "_key_0",
    "_found_0",
    "_dedup_0",
    "text_id",
    "spans",
    "row",
    "place",
    "tie",
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "on", "ßi", "the")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).rstrip()


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["xx", "yy", f"z{seed}"])
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build a corpus with exact and near duplicates, shared passages, nulls, blanks, repeated rows and IDs, and a long text."""
    base_text = generate_prose(1, 120)
    passage = generate_prose(2, 60)
    long_text = generate_prose(3, 30_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "a b c",
        "A  b\nc",
        "a b c d",
        "É e e e",
        "é e e e",
    ]
    texts += [
        base_text,
        base_text,
        base_text.replace(" ", " \t "),
        *(replace_words(base_text, seed, 1 + seed % 4) for seed in range(40)),
    ]
    texts += [
        f"{generate_prose(seed, seed % 30)} {passage} {generate_prose(-seed, 25)}"
        for seed in range(100, 130)
    ]
    texts += [generate_prose(seed, 80) for seed in range(200, 210)]
    texts += [f"{generate_prose(4, 40)} then {generate_prose(4, 40)}", "a " * 300]
    texts += ["a" * 200, "a" * 49, "a" * 50, "\x00" * 70, "\x00" * 60]
    texts += [
        long_text,
        f"{long_text[50_000:50_700]} 日本語\N{NO-BREAK SPACE} 😀 # <|endoftext|> it's",
        long_text[-90:],
    ]
    rows = list(enumerate(texts, start=-3))
    random.Random(0).shuffle(rows)
    duplicate_text = generate_prose(5, 50)
    null_id_text = generate_prose(6, 50)
    rows += [
        (500, duplicate_text),
        (500, duplicate_text),
        (501, generate_prose(7, 50)),
        (501, generate_prose(7, 49) + " more"),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text + " end"),
        (None, passage),
        (None, None),
    ]
    return [*rows, (2**63 - 1, generate_prose(6, 20))]


def make_labelled_documents(start_id: int, stop_id: int) -> list[tuple[int, str, int]]:
    """Generate clean documents labelled quality 1 and three kinds of corrupted documents labelled quality 0."""
    corruptions = {
        0: lambda word: f"{word.upper()}!!",
        1: lambda word: f"{word}###",
        2: lambda word: f"{word} " * 6,
    }
    rows = []
    for doc_id in range(start_id, stop_id):
        text = generate_prose(10_000 + doc_id, 40 + doc_id % 90)
        corrupt_word = corruptions.get(doc_id % 10)
        rows.append(
            (doc_id, " ".join(map(corrupt_word, text.split())), 0)
            if corrupt_word
            else (doc_id, text, 1)
        )
    return rows


def create_documents_df(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns that have edge-case names and types."""
    extra_columns = {name: lit(name) for name in CLASHING_NAMES} | {
        "a.map": create_map(lit("key"), lit(1))
    }
    return (
        spark.createDataFrame(rows, "doc_id bigint, text string")
        .coalesce(2)
        .withColumns(extra_columns)
    )


def preserves_extra_columns(rows: list[dict]) -> bool:
    """Return whether the extra columns added by ``create_documents_df`` are preserved."""
    return all(
        row[name] == name and row["a.map"] for row in rows for name in CLASHING_NAMES
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
