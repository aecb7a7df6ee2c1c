"""Builders for small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql.functions import lit

from cellcast.storage import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "size",
        "copies",
        "key",
        "doc",
        "target",
        "score",
        "root",
        "kept",
        "n",
        "ids",
        "start",
    ),
    *(
        "shard",
        "host",
        "path",
        "bad",
        "template",
        "file",
        "offset",
        "point",
        "links",
        "found",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "no\xa0break and　wide spaces,\x0bvertical\x0ctabs\x1cand more",
    "Ünïcödé ΟΔΟΣ İstanbul é 🌧🌧 東京都 \x00 nul",
    "it's <|endoftext|> a  <|endoftext|>\n\n  b ",
    "x" * 3000,
]


def words(count, seed):
    """Generate a list of random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(count)]


def make_prose(count, seed):
    """Generate a text of `count` random words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=count)
    return "".join(
        map("".join, zip(words(count, seed), separators, strict=True))
    ).strip()


def split_words(text):
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df):
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def documents(spark, rows):
    """Build a documents DataFrame from texts or `(doc_id, text[, source])` tuples."""
    keyed_rows = (
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    )
    records = [
        (doc_id, text, "en", source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in keyed_rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_conflicting_columns(literal_table(spark, records, schema).coalesce(3))


def components(ids, edges):
    """Map each ID to the smallest ID in its connected component, using label propagation."""
    roots = {node: node for node in ids}
    while pending_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in pending_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
