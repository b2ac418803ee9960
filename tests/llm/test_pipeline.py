"""End-to-end tests that the final token IDs reflect every stage of the corpus pipeline."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from changeledger.llm.inputs import DOCUMENT_COLUMNS, PIECE_MODEL, get_tokenizer_path
from changeledger.llm.queries import train_toxicity
from tests.comparing import to_multiset, collect_records
from tests.llm.corpora import (
    make_document,
    create_df,
    make_edge_case_documents,
    generate_prose,
    add_conflicting_columns,
    write_corpus,
)

CLEAN = range(200)
TOXIC = range(200, 260)
COPIES = range(300, 340)
PRIVATE = range(400, 410)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    # The toxic term and email addresses are synthetic test data.
    rows = [make_document(n, generate_prose(n)) for n in CLEAN] + [
        make_document(n, f"{generate_prose(n)} zorglub") for n in TOXIC
    ]
    rows += [
        make_document(n, generate_prose(n - 300) + " again" * (n % 2)) for n in COPIES
    ]
    rows += [
        make_document(n, f"{generate_prose(n)} jo{n}@example.com", "mail")
        for n in PRIVATE
    ]
    labels = [{"doc_id": n, "toxic": int(n in TOXIC)} for n in range(250)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
    )


@pytest.fixture(scope="module", autouse=True)
def toxicity_fitted_once(spark, data_dir):
    toxicity_model = train_toxicity(spark, data_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "train_toxicity", lambda spark, data_dir: toxicity_model
        )
        yield


def test_pipeline_produces_expected_token_ids(spark, data_dir):
    reference = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    rows = collect_records(corpus_pipeline.run(spark, data_dir))
    expected = {n: generate_prose(n) for n in CLEAN} | {
        n: f"{generate_prose(n)} [EMAIL]" for n in PRIVATE
    }
    assert all(
        row["round_trips"] and row["ids"] == reference.encode(expected[row["doc_id"]])
        for row in rows
    )
    assert len(rows) == pytest.approx(len(expected), rel=0.2)
    assert sum(row["source"] == "mail" for row in rows) > 2 * len(PRIVATE)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, data_dir, name, stage
):
    edge_case_df = create_df(spark, "documents", make_edge_case_documents())
    result = stage(spark, add_conflicting_columns(edge_case_df), data_dir).toArrow()
    if name == "sentencepiece":
        assert to_multiset(result, "doc_id", "source") == to_multiset(
            edge_case_df, "doc_id", "source"
        )
    else:
        assert tuple(result.column_names) == DOCUMENT_COLUMNS
        assert result.num_rows and set(to_multiset(result)) <= set(
            to_multiset(edge_case_df)
        )
        assert (to_multiset(result) == to_multiset(edge_case_df)) == (
            name in ("toxicity", "personal_data")
        )
    assert stage(spark, edge_case_df.limit(0), data_dir).isEmpty()
