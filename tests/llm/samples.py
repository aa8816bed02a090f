"""Small test corpora. All text is synthetic, including the toxic and malformed samples."""

from __future__ import annotations

import random

from lapsewatch.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "  padded   words \n",
    "Ünïcode İ ß\N{NO-BREAK SPACE} joined\N{EM SPACE} \N{IDEOGRAPHIC SPACE} 語 😀 \x85 x",
    "nul \x00 and \x1c  controls\x00",
    "it's <|endoftext|> we'll  <s> ▁marker",
    "x" * 20_000,
]

# Column names the operators use internally, plus a dotted name that Spark could parse as a nested field.
CONFLICTING_COLUMNS = (
    "key size count score ids bucket slot lane start group rule host path origin words parts content original"
    " component_id keep_id n_words places threshold rejected language doc part draw toxic shard meta.url"
).split()


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 3000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random()):x}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"new{rng.randrange(10**6)}"], [words[index], "also"]]
        )
    return " ".join(words)


def assign_ids(texts: list, seed: int = 0) -> dict:
    """Key the texts by sparse, shuffled ids, including negative values and the int64 minimum and maximum."""
    ids = [
        -(2**63),
        2**63 - 1,
        0,
        -7,
        *random.Random(seed).sample(range(1, 2**40), len(texts)),
    ]
    ids = ids[: len(texts)]
    random.Random(seed).shuffle(ids)
    return dict(zip(ids, texts))


def documents(
    spark, texts: dict, sources: dict | None = None, langs: dict | None = None
):
    """Build a three-partition documents DataFrame with extra rows and columns that should not affect results.

    The extras are a row with a null id, an exact duplicate, a duplicate id with null text, and conflicting column names.
    """
    rows = [
        {
            "doc_id": key,
            "text": text,
            "source": (sources or {}).get(key),
            "lang": (langs or {}).get(key),
        }
        for key, text in texts.items()
    ]
    if rows:
        rows += [{"text": "a row without an id"}, rows[0], {**rows[-1], "text": None}]
    df = create_local_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
    return df.repartition(3)


def collect_by_id(df, *columns: str, key: str = "doc_id") -> dict:
    rows = df.select(key, *columns).toArrow().to_pylist()
    values_by_id = {
        row[key]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
