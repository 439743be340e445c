"""The corpus pipeline end to end on a small table made for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_drops_copies_and_adds_tokens(spark, tmp_dir):
    pick = random.Random(1)
    words = "the of and to in is that for with was on are by this from".split()

    def text():
        return " ".join(pick.choice(words) + str(pick.randrange(50)) * (pick.random() < 0.4) for _ in range(80))

    clean = [text() for _ in range(30)]
    texts = clean + [clean[0], clean[0] + "  ", clean[1].replace(" ", "\n"), clean[2] + " extra", None, "", "12 34"]
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, tmp_dir)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    kept = {r.doc_id: r for r in result.collect()}
    assert len(kept) == 30 and set(range(3, 30)) <= set(kept)
    assert all(len(r.token_ids) > 50 for r in kept.values())
