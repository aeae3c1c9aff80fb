import pytest

import corpus_pipeline
from editstream.llm.bpe import read_ranks
from editstream.llm.chunks import resolve_tokenizer_path
from editstream.llm.queries import RANKS_FILE
from editstream.session import materialize
from tests.llm.support import documents, generate_text


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus and its labels, and return the directory path.

    IDs below 30 are toxic, IDs from 200 are duplicates or near-duplicates, and every document
    contains an email address.
    """
    texts = [
        f"{generate_text(n, 80)} {'You vermin. ' * (n < 30)}Ask u{n}@example.org"
        for n in range(200)
    ]
    texts += [texts[50], texts[51].replace(" ", "\n").replace("b", "B")]
    rows = [(n, text, "b" if n % 10 < 2 else "a") for n, text in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(str(path / "documents.parquet"))
    labels = spark.range(5, 150).selectExpr("id AS doc_id", "int(id < 30) AS toxic")
    labels.write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    tokens = {
        rank: token
        for token, rank in read_ranks(resolve_tokenizer_path(RANKS_FILE)).items()
    }
    for row in rows:
        assert 30 <= row.doc_id < 200
        assert row.round_trips
        text = b"".join(map(tokens.get, row.token_ids)).decode()
        assert text == f"{generate_text(row.doc_id, 80)} Ask <EMAIL>"
    upsampled_ids = [n for n in range(30, 200) if n % 10 < 2]
    assert sorted(row.doc_id for row in rows if row.source == "b") == sorted(
        upsampled_ids * 3
    )
    assert len(rows) == 170


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_stages_handle_edge_case_rows_and_empty_input(spark, folder, table, request):
    docs = input_docs = request.getfixturevalue(table)
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, folder))
    assert docs.isEmpty() == input_docs.isEmpty()
    assert docs.filter("NOT round_trips").isEmpty()
