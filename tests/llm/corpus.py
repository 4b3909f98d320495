"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "quality": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT},
    "labelled_urls": {"url": _TEXT, "blocked": pa.int32()},
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "version",
        "row",
        "digest",
        "node",
        "size",
        "count",
        "length",
        "start",
        "first",
    ),
    *("chunk", "spans", "proposed", "weight", "votes", "n_words", "x_1", "a.b"),
)


def generate_text(seed, num_words, words_per_line=12):
    """Generate sentences of random words and stop words; different seeds share no passage."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "für"])
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9)))

    words = [generate_word() for _ in range(num_words)]
    lines = (
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def replace_random_words(text, seed, fraction):
    """Replace approximately ``fraction`` of the words in the text with random tokens."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.getrandbits(40):x}" if rng.random() < fraction else word
        for word in text.split()
    )


def junk(seed, num_words=80):
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = generate_text(seed, num_words).split()
    corrupted_texts = (
        " | ".join(words),
        " ".join(f"{word}{'#$%&*'[len(word) % 5] * 3}" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:4] for _ in range(num_words // 4)),
    )
    return corrupted_texts[seed % len(corrupted_texts)]


def labelled_urls():
    """Return synthetic URLs with two-word site names, labelled 1 if blocked and 0 otherwise."""
    allowed_words = "garden choir museum library wiki school recipes weather news archive chess trains"
    blocked_words = "casino slots poker xxx porn viagra pills"
    templates = (
        "www.{}.example.com/en/",
        "{}.example.org/de/",
        "{}.test/",
        "m.{}.invalid/",
        "{}.lan/",
    )
    return [
        (
            f"https://{templates[index % len(templates)].format('-'.join(word_pair))}{index}",
            blocked,
        )
        for blocked, words in enumerate((allowed_words, blocked_words))
        for index, word_pair in enumerate(permutations(words.split(), 2))
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows():
    """Return rows with null IDs and texts, empty and long texts, and a duplicate row and ID."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\r\x0b\x0c "),
        (904, "One"),
        (
            905,
            "Ünïcode\u00a0İ J\u030c 𝒳 😀, it's 12.5%!! <|endoftext|> <|ENDOFTEXT|> x\x1cy \x00",
        ),
        (906, generate_text("long", 40_000)),
        (907, generate_text("repeated row", 70)),
        (907, generate_text("repeated row", 70)),
        (908, generate_text("one of two", 70)),
        (908, generate_text("two of two", 70)),
        (None, generate_text("no id", 70)),
        (None, None),
    ]


def table(spark, rows, **column_types):
    """Create a DataFrame from rows using the given Arrow column types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(spark, rows, extra_columns=()):
    """Create a three-partition DataFrame of (doc_id, text) rows plus constant ``extra_columns``."""
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string()).repartition(3)
    return docs_df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def assert_extra_columns_preserved(rows):
    assert all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def write_tables(folder, **tables):
    """Write every input table as Parquet; omitted fields are null and omitted tables are empty."""
    for name, column_types in SCHEMAS.items():
        rows = [dict(zip(column_types, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(column_types)),
            folder / f"{name}.parquet",
        )
    return str(folder)
