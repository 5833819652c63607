"""Synthetic texts for the corpus tests. Some are intentionally garbled."""

import random

from pyspark.sql import functions as F

from tests.support import make_df

SNIPPETS = [
    *" ,  ,\n,\t,\r\n,\0,\x1c,\x85,\xa0, ".split(","),
    *"a s t re ll d m ' ' ! = - 1 23 ٣ the ing A İ Σ é é 中 😀 ▁ \U0010ffff <|endoftext|> <s> <0x41>".split(),
]
# Names that the operators use for output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "id row first label lot size node root group slice block rest digest signature bytes vector weights scope "
    "score spans attention n_bytes n_tokens n_links n_removed kept_bytes ids start offset secrets a.b c`d"
).split()


def generate_fuzz_texts(count, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices([*SNIPPETS, " ", " "], k=rng.randrange(30)))
        for _ in range(count)
    ]


def generate_prose(
    word_count,
    seed=0,
    syllables=("ka", "lo", "mi", "ren", "tu", "sha", "vo", "din", "el", "po"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def generate_edge_case_rows():
    """Return rows with null or duplicate IDs and texts that are null, empty, blank, duplicated or over batch or word limits."""
    texts = [
        None,
        "",
        " \n",
        generate_prose(40),
        generate_prose(40),
        "a" * 20_000,
        " " * 3000 + "x",
        *generate_fuzz_texts(60),
    ]
    long_text = (generate_prose(20_000, 1) + "\n") * 35
    return [
        *enumerate(texts),
        (3, generate_prose(40)),
        (3, generate_prose(9, 2)),
        (None, generate_prose(12, 3)),
        (None, None),
        (-5, long_text),
    ]


def documents(spark, rows):
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_columns_preserved(result, replaced_columns):
    """Assert that column names are unique and only ``replaced_columns`` changed among the conflicting columns."""
    assert len(set(result.columns)) == len(result.columns)
    first_row = result.first()
    assert {name for name in CONFLICTING_COLUMNS if first_row[name] != "mine"} == set(
        replaced_columns
    )


def find_connected_components(ids, is_similar):
    """Compare all pairs of row indices and return each row's ID, the smallest ID in its component, and its degree."""
    adjacency = [
        {b for b in range(len(ids)) if a != b and is_similar(a, b)}
        for a in range(len(ids))
    ]
    result = []
    for index, row_id in enumerate(ids):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        result.append(
            (
                row_id,
                min({ids[node] for node in visited} - {None}, default=None),
                len(adjacency[index]),
            )
        )
    return result
