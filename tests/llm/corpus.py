"""Small test corpora and reference implementations of the corpus operators.

All texts in this module are synthetic.
"""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq

from latewing.session import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "size",
    "copies",
    "kept",
    "score",
    "group",
    "start",
    "count",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï cödé no split 日本語 😀 ▁ \x00 ￿",
    "a  b \n\n c\r\n it's  'll <|endoftext|>  ",
    "x" * 3000,
    "tick tock " * 400,
]

_SYLLABLES = ["ka", "lo", "mi", "né", "su", "ta", "ve", "ro", "bü", "di", "en", "ast"]


def generate_text(seed, num_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    separators = (
        rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for _ in words
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def replace_words(text, positions, prefix="z"):
    words = text.split(" ")
    return " ".join(
        f"{prefix}{n}" if n in positions else word for n, word in enumerate(words)
    )


def documents(spark, rows):
    """Build a documents DataFrame with extra columns whose names conflict with internal ones.

    Each row is either a text or an (id, text[, lang, source]) tuple.
    """
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    columns = ("doc_id", "text", "lang", "source")
    records = [
        dict(zip(columns, row)) | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
        for row in rows
    ]
    extra_schema = "".join(f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    return create_local_df(spark, records, SCHEMA + extra_schema)


def read_table_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_multiset(df, *columns):
    """Collect the rows of a DataFrame into a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return tuple((text or "").encode().lower().split())


def reference_duplicate_clusters(rows, threshold_percent=80):
    """Cluster (id, text) rows by all-pairs Jaccard similarity.

    Return a multiset of (id, shingle count, minimum id in the cluster).
    """
    tokenized = [split_lowercase_words(text) for _, text in rows]
    shingle_sets = [
        {w[n : n + 5] for n in range(max(len(w) - 4, bool(w)))} for w in tokenized
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = (
            len(shingle_sets[a] & shingle_sets[b]) if labels[a] != labels[b] else 0
        )
        if overlap and 100 * overlap >= threshold_percent * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_ids[label] = min(doc_id, min_ids.get(label, doc_id))
    return Counter(
        (row[0], len(s), min_ids.get(label))
        for row, s, label in zip(rows, shingle_sets, labels)
    )


def reference_substring_dedup(rows, length):
    """Remove repeated substrings from (id, text) rows by counting every `length`-byte window.

    Yield (id, byte count, removed byte count, span count, retained bytes) for each row.
    """
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[n : n + length]) for t in texts for n in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for n in range(len(text) - length + 1):
            if window_counts[hash(text[n : n + length])] > 1:
                mask[n : n + length] = b"\1" * length
        retained = bytes(byte for byte, is_removed in zip(text, mask) if not is_removed)
        yield doc_id, len(text), sum(mask), len(re.findall(b"\1+", mask)), retained


def sha256(content):
    return hashlib.sha256(content).hexdigest()
