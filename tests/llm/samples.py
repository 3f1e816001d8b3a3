"""Small test inputs and helpers. All texts here, including the corrupted ones, are synthetic."""

import os
import random

import duckdb
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    " \t\r\n ",
    "It's  what we'll do, isn't it? 'Tis they're 'r 've'd I'M !'s x'llama",
    "tabs\t\tand\n\n\nlines \n mixed   spaces  nbsp em\u0085next\x1c\x1dend  ",
    "<|endoftext|>",
    "before <|endoftext|>'s  <|endoftext|><|endoftext|> after<|startoftext|> <|endof",
    "Ünïcödé é ΣΟΦΟΣ İstanbul 漢字かな 한글 עברית ١٢٣ ½ Ⅷ 😀👩‍👩‍👧 \U0001e4d0\U00011f50 ﻿�",
    "nul\x00byte \x01\x7f 1234567890 3.14159 ---------- ==== ...... !!!",
    "a" * 999,
    "ab" * 300 + " " * 70 + "\n" * 33 + "0" * 101,
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate random words with almost no repeated n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def make_tokenizer_edge_cases(seed, n_texts, max_fragments=25):
    """Generate texts from fragments whose boundaries tend to expose tokenizer bugs."""
    fragments = [
        *" \n\t'sdtlrve.!-0aé漢😀 ",
        "  ",
        "'ll",
        "'re",
        "the",
        "ing",
        "aaa",
        "<|endoftext|>",
    ]
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(n_texts)
    ]


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def read_texts(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_duckdb_query(sql, corpus_dir):
    """Run a DuckDB query against the tables in ``corpus_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return sorted(connection.sql(sql).fetchall())


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def brute_force_components(ids, has_edge):
    """Map each ID to (smallest ID in its connected component, node degree) by checking every pair."""
    neighbours = {a: [b for b in ids if a != b and has_edge(a, b)] for a in ids}
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (component_ids[node], len(neighbours[node])) for node in ids}
