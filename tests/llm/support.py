"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names used by the operators, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    """anchors block carried count decoded digest epoch fingerprint kept key leader
    lines piece position queue range rank row score shard size spans start target token_ids toxic
    training weight words""".split()
)


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words, vocabulary=400):
    """Generate synthetic words with a skewed frequency distribution, in ten-word sentences."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zu än".split()

    def generate_word(position):
        word_id = int(vocabulary ** rng.random()) + 19
        word = (
            syllables[word_id % 20]
            + syllables[word_id // 20 % 20]
            + "n" * (word_id // 400)
        )
        return word + "." * (position % 10 == 9 or position == n_words - 1)

    return " ".join(map(generate_word, range(n_words)))


def make_edge_case_rows():
    """Return (doc_id, text, source) rows with nulls, empty and long texts, ties and duplicates."""
    return [
        (1, generate_text(1, 60), "web"),
        (1, generate_text(1, 60), "web"),
        (2, None, "web"),
        (3, "", None),
        (4, " \t\r\n\x0b\x0c ", "books"),
        (5, "One", "books"),
        (
            6,
            "ÉCOLE Straße\u00a0non\u2003breaking 漢字かな 😀😀 it's\x1c \x00 done.  ",
            None,
        ),
        (7, generate_text(7, 30_000), "books"),
        (8, "x" * 50_000, "web"),
        (9, generate_text(9, 40), "web"),
        (9, generate_text(10, 40), "books"),
        (None, generate_text(11, 40), "web"),
        (-5, generate_text(1, 60), "Web"),
        (2**62 + 1, "two words", ""),
    ]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [
        dict(
            zip(
                DOCUMENTS.names,
                (doc_id, text, None, *(source or ["web"]), len(text or "")),
            )
        )
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).repartition(
        partitions
    )


def with_conflicting_columns(rows):
    return rows.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def to_sorted_tuples(rows):
    """Return rows as a sorted list of tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(rows):
    return bool(re.search("EvalPython|InPandas|InArrow", get_physical_plan(rows)))
