import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, collect_dicts, query
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_failed_run_resumes_after_last_completed_stage(
    spark, dataset, tmp_path, monkeypatch
):
    started_stages, output_dir = [], str(tmp_path)

    def make_filter_stage(name, condition):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.where(condition)

        return name, stage

    stages = [
        make_filter_stage("first", "n_chars > 100"),
        make_filter_stage("second", "isnull(raise_error('lost'))"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, dataset, output_dir)
    stages[1] = make_filter_stage("second", "n_chars < 500")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, dataset, output_dir)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(
            spark, dataset.replace("sf0.01", "sf0.001"), output_dir, resume=True
        )

    result_df = corpus_pipeline.run(spark, dataset, output_dir, resume=True)
    assert started_stages == ["first", "second", "second"]
    expected = query(
        dataset, "SELECT * FROM documents WHERE n_chars BETWEEN 101 AND 499"
    )
    assert_same_rows(result_df.toArrow(), expected)


@pytest.mark.parametrize(
    "rows", [edge_case_rows(generate_text(4, 50_000)), []], ids=["odd", "empty"]
)
def test_all_stages_handle_edge_case_and_empty_input(spark, data_root, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    input_rows = collect_dicts(docs)
    *filter_stages, encode = (stage for _, stage in corpus_pipeline.STAGES)
    for stage in filter_stages:
        result_df = stage(spark, docs, str(data_root / "sf0.001"))
        assert result_df.dtypes == docs.dtypes
        assert all(row in input_rows for row in collect_dicts(result_df))
    assert [row["round_trip"] for row in collect_dicts(encode(spark, docs, ""))] == [
        True
    ] * len(rows)
