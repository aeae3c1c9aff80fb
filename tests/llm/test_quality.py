from collections import Counter

from pyspark.sql.functions import avg, col

from editstream.llm.quality import evaluate_quality, find_line_violation
from editstream.llm.queries import quality_verdicts
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    words_in,
)


def reference_metrics(doc_id, text, *_):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def collect_quality_metrics(docs):
    return to_sorted_tuples(row[:7] for row in evaluate_quality(docs).collect())


def test_metrics_match_brute_force(spark):
    texts = [
        generate_text(n, n, vocabulary=3).replace(". ", "\n \n#\n")
        for n in range(1, 120)
    ]
    rows = list(enumerate([*texts, "a " * 8, "a " * 9, "a\r\na\na\n\n\n"]))
    assert collect_quality_metrics(documents(spark, rows)) == to_sorted_tuples(
        reference_metrics(*row) for row in rows
    )


def test_detects_line_violations(spark):
    cases = {
        "A plain sentence.": None,
        'She said "stop!" \r': None,
        "It costs 5 | 6 dollars, really!!": None,
        "Cut off in the mid": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today.": "punctuation",
        "Home | News | About.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "This site Uses Cookies.": "boilerplate",
        f"{generate_text(0, 60)} So much for the privacy policy.": None,
    }
    lines = spark.createDataFrame([(line,) for line in cases], "line string")
    assert (
        dict(lines.select("line", find_line_violation(col("line"))).collect()) == cases
    )


def test_allows_removing_up_to_half_of_document_text(spark):
    body = generate_text(0, 40)
    texts = [f"Home | A | B\n\n{body}\nEnd.\nEnd."]
    texts += [f"{body}\n{'x' * (len(body) + extra_chars)}" for extra_chars in (0, 1)]
    result = evaluate_quality(documents(spark, enumerate([*texts, "Too short."])))
    assert not uses_python_udf(result)
    assert to_sorted_tuples(
        result.select("doc_id", "kept", "lost_chars", "clean_text")
    ) == [
        (0, True, 16, f"{body}\nEnd."),
        (1, True, len(body), body),
        (2, False, len(body) + 1, body),
        (3, False, 0, "Too short."),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_quality_metrics(odd_docs) == to_sorted_tuples(
        reference_metrics(*row) for row in make_edge_case_rows()
    )
    assert evaluate_quality(odd_docs).filter("kept IS NULL").isEmpty()
    assert collect_quality_metrics(no_docs) == []


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labeled_results = quality_verdicts(spark, sample_dir).join(labels, "doc_id")
    pass_rates = dict(
        labeled_results.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.93
    assert pass_rates[0] < 0.15
