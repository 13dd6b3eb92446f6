import shutil

import pytest

import corpus_pipeline
from barsmith.llm.queries import read_corpus_table
from barsmith.llm.runs import INPUT_TABLES, run_stages
from barsmith.session import session_settings
from tests.llm.corpora import collect_by_doc_id


def keep_english(spark, docs, data_dir):
    return docs.where("lang = 'en'")


def keep_nothing(spark, docs, data_dir):
    return docs.limit(0)


def fail_while_writing(spark, docs, data_dir):
    return docs.where("raise_error(concat('lost at ', doc_id)) IS NULL")


def test_failed_run_resumes_after_last_completed_stage(spark, small_dir, tmp_path):
    with pytest.raises(Exception, match="lost at"):
        run_stages(
            spark,
            [("english", keep_english), ("last", fail_while_writing)],
            small_dir,
            str(tmp_path),
        )
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == ["english"]

    results = run_stages(
        spark,
        [("english", fail_while_writing), ("last", keep_nothing)],
        small_dir,
        str(tmp_path),
    )
    english_texts = collect_by_doc_id(
        read_corpus_table(spark, small_dir).where("lang = 'en'"), "text"
    )
    assert [(result.rows, result.was_stored) for result in results] == [
        (len(english_texts), True),
        (0, False),
    ]
    assert (
        collect_by_doc_id(spark.read.parquet(results[0].path), "text") == english_texts
    )


def test_resume_is_rejected_when_input_or_stages_differ(
    spark, small_dir, medium_dir, tmp_path
):
    for name in INPUT_TABLES:
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    stages = [("english", keep_english)]
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    run_stages(spark, stages, data_dir, output_dir)
    with pytest.raises(FileExistsError):
        run_stages(spark, [("nothing", keep_nothing), *stages], data_dir, output_dir)
    with pytest.raises(FileExistsError):
        run_stages(spark, stages, data_dir, output=data_dir)
    shutil.copyfile(f"{medium_dir}/labels.parquet", tmp_path / "labels.parquet")
    with pytest.raises(FileExistsError):
        run_stages(spark, stages, data_dir, output_dir)


def test_cli_reports_row_count_per_stage(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("nothing", keep_nothing)])
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        for _ in range(2):
            corpus_pipeline.main([small_dir, str(tmp_path)])
    expected_line = f"nothing: 0 rows in {tmp_path}/nothing"
    assert capsys.readouterr().out.splitlines() == [
        expected_line,
        f"{expected_line} (from an earlier run)",
    ]
