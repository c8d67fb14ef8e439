"""Small synthetic corpora and helpers for the tests."""

import random
import string

from pyspark.sql.functions import lit

from flowgauge.session import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS\r\n",
    "no break em\x1cfs\x85nel \x00nul",
    "İstanbul ẞ ǅ ΣΊΣΥΦΟΣ K é 😀👩‍👩‍👧 漢字かな ١٢٣",
    "it's they'RE we'll   'd\n\n\n  x <|endoftext|> 3.14159 ",
]

# Names that the operators use for temporary or output columns, and one that needs quoting.
_CONFLICTING_COLUMN_NAMES = (
    "key facts record place node first size row copy label line token_ids kept a.b"
)


def generate_prose(seed, n_words, words_per_line=None):
    """Generate random words mixed with English stop words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    words = [generate_word() for _ in range(n_words)]
    step = words_per_line or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def make_document_rows(texts, ids=None, sources=None):
    """Build ``documents`` rows, defaulting to sequential IDs from 0 and a single source."""
    ids = range(len(texts)) if ids is None else ids
    sources = ["web"] * len(texts) if sources is None else sources
    rows = zip(ids, texts, sources, strict=True)
    return [
        (doc_id, text, "en", source, text and len(text) or None)
        for doc_id, text, source in rows
    ]


def make_documents_df(spark, texts, ids=None, sources=None):
    return create_local_df(
        spark, make_document_rows(texts, ids, sources), DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df):
    """Add columns whose names are likely to collide with those an operator creates."""
    names = [
        name for name in _CONFLICTING_COLUMN_NAMES.split() if name not in df.columns
    ]
    return df.withColumns({name.upper(): lit("mine") for name in names})


def reference_connected_components(n_nodes, has_edge):
    """Label each node in ``range(n_nodes)`` with the lowest node ID in its connected component."""
    labels = list(range(n_nodes))
    for i in range(n_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted([labels[i], labels[j]])
                labels = [low if label == high else label for label in labels]
    return labels


def sort_rows(rows):
    """Sort tuples in the same order as ``collect_sorted_rows``: ascending, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
