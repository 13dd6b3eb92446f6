import pytest

from barsmith.llm.filters.quality import fit_quality_model
from barsmith.llm.filters.saving import load_model, save_model
from barsmith.llm.filters.toxicity import fit_toxicity_model
from barsmith.llm.queries import read_corpus_table


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_loaded_model_matches_original_scores_on_unseen_documents(
    spark, small_dir, medium_dir, tmp_path, fit
):
    model = fit(
        read_corpus_table(spark, small_dir),
        read_corpus_table(spark, small_dir, "labels"),
    )
    save_model(spark, model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    scores = (
        read_corpus_table(spark, medium_dir)
        .select(model.score(), loaded_model.score())
        .collect()
    )
    assert all(before == after for before, after in scores) and len(set(scores)) > 2
    with pytest.raises(FileExistsError):
        save_model(spark, model, str(tmp_path))
