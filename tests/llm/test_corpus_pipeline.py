import corpus_pipeline
from llm.samples import ODD_TEXTS, near_copies

from flowlens.sources.tables import table_path


def test_every_stage_keeps_clean_documents_and_its_columns(spark, tmp_path):
    clean = near_copies(seed=9, families=30, members=1)
    copies = [clean[7]] * 3 + [clean[8] + " x"]
    texts = clean + copies + ODD_TEXTS
    rows = [(i, text, "en" if i % 2 else None, "src", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-2:], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(
        table_path(str(tmp_path), "labels"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "n_tokens", "token_ids"]
    kept = [r.doc_id for r in found.collect()]
    assert len(kept) == len(set(kept)) and set(range(len(clean))) <= set(kept)
    assert not set(kept) & set(range(len(clean), len(clean) + len(copies)))
    assert not set(kept) & {len(clean) + len(copies) + i for i, t in enumerate(ODD_TEXTS) if not (t or "").strip()}


def test_unlabelled_and_empty_tables_and_clashing_names(spark, tmp_path):
    texts = [*near_copies(seed=4, families=20, members=1), "123 456", None, ""]
    names = ["doc_id", "text", "lang", "source", "n_chars", "score", "lang_pred", "n_lines", "n_removed", "_key", "key", "kept", "node"]
    rows = [(i, text, None, "src", 1, *[f"{name}-{i}" for name in names[5:]]) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names[5:])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int")
    for name, docs, kept in (("some", rows, set(range(20))), ("none", [], set())):
        folder = str(tmp_path / name)
        spark.createDataFrame(docs, schema).write.parquet(table_path(folder, "documents"))
        labels.write.parquet(table_path(folder, "labels"))
        found = corpus_pipeline.run(spark, folder).collect()
        assert {r.doc_id for r in found} == kept
        assert all(r[n] == f"{n}-{r.doc_id}" for r in found for n in names[5:])
