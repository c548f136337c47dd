"""Helpers for building small test corpora. All texts are synthetic."""

import random

from hypothesis import settings

from monthwise.session import create_small_dataframe

deterministic_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)

# Names the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "row",
    "id",
    "count",
    "fingerprint",
    "lines",
    "guess",
    "order",
    "block",
    "copy",
    "draw",
    "pool",
)


def table(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from tuples."""
    names = [column.split()[0] for column in schema.split(", ")]
    return create_small_dataframe(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def numbered(spark, texts):
    """Create a three-partition DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts))).repartition(3)


def add_conflicting_columns(df, *output_cols):
    """Add a dummy column for each internal name and given output name, plus one with a dot in its name."""
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS `{name}`"
            for name in (*INTERNAL_COLUMN_NAMES, *output_cols, "a.b")
        ],
    )


def make_random_text(
    n_words, seed, syllables=("ka", "lo", "mi", "ne", "tur", "sa", "vi", "do")
):
    """Generate text from random words of two to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
