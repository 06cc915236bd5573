"""Small test corpora. All text is synthetic, including the deliberately garbled samples."""

import random

from pyspark.sql.functions import lit

from clanlens.sources.tables import create_local_dataframe

SYLLABLES = "ka lo mi ren tas vo ne di sul pa ér ön ñu 語".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row block text_id node component words tokens chunks size seed kept score ids spans count "
    "host path rule match key length n_words y _key_0 _rows"
).split()


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(seed, n_words=80):
    return " ".join(words(seed, n_words))


def replace_words(text, seed, n_edits):
    """Replace n_edits randomly chosen words in the text with new ones."""
    rng, tokens = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(tokens)), n_edits):
        tokens[pos] = f"edit{seed}x{pos}"
    return " ".join(tokens)


def edge_case_docs():
    """Return docs with nulls, blanks, periodic or long text, and duplicate rows, ids or content."""
    shared_passage = make_prose(1, 60)
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (3, "one"),
        (4, "ONE "),
        (5, make_prose(2)),
        (5, make_prose(2)),
        (5, make_prose(3)),
        (6, make_prose(2).replace(" ", " \n ")),
        (7, replace_words(make_prose(2), 1, 1)),
        (None, make_prose(3)),
        (None, make_prose(4)),
        (None, make_prose(4)),
        (None, None),
        (-8, f"{make_prose(5, 20)} {shared_passage} {make_prose(6, 9)}"),
        (2**62, f"{shared_passage} {make_prose(7)} {shared_passage}"),
        (10, "a" * 3000),
        (11, "la " * 700),
        (12, "İ K\u212a \x00 a\u00a0b\x1cc\x85 😀😀 it's we'll \uffff"),
        (13, make_prose(8, 30_000)),
        (14, f"{make_prose(9, 5)} {make_prose(8, 300)}"),
    ]


def table(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, lit("in the way")))
