import random
from collections import Counter
from pathlib import Path

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.support import create_df, values
from vitals.session import materialize, setting

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_edge_case_rows(spark):
    footer = random_text(900, 20)
    long_text = random_text(901, 60_000)
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 80)}\n{footer}{doc_id}",
            "en",
            "abc"[doc_id % 3],
            None,
        )
        for doc_id in range(100, 160)
    ]
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, random_text(20, 80).replace(" ", " ### "), "en", "a", 1),
        (None, random_text(21, 80), None, None, None),
        rows[1],
    ]
    rows += [(200, rows[2][1], "en", "a", 1), (30, long_text, "en", "c", 1)]
    rows += [
        (
            31,
            long_text.translate(str.maketrans("abcdefghijklm", "ABCDEFGHIJKLM")),
            "en",
            "c",
            1,
        )
    ]
    docs = corpus.create_edge_case_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS removed", "2 AS kept", "3 AS copies"
    )
    stage_dfs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], ""), name))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    filtered, line_deduped, doc_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs[1:]
    )

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    clean_ids = [*range(100, 160), None, 30]
    assert count_ids(filtered) == Counter([*clean_ids, 101, 31, 200])
    assert count_ids(line_deduped) == Counter([*clean_ids, 101, 31])
    assert [row.doc_id for row in line_deduped if footer in row.text] == [100]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert count_ids(doc_deduped) == Counter(clean_ids)
    assert count_ids(mixed) == count_ids(encoded) != count_ids(doc_deduped)
    assert max(count_ids(mixed).values()) == 3
    assert all(
        row.lossless
        and row.n_tokens
        and (row.removed, row.kept, row.copies) == (1, 2, 3)
        for row in encoded
    )
    corpus.assert_conflicting_columns_preserved(encoded)


def test_run_drops_near_duplicates_and_cleans_up_intermediate_state(spark, tmp_path):
    def make_near_duplicate(lines, num_rewritten):
        edited_lines = [line.replace("a", "o", 1) for line in lines]
        for i in rng.sample(range(len(lines)), num_rewritten):
            edited_lines[i] = random_text(rng.getrandbits(40), 30)
        return "\n".join(edited_lines)

    rng = random.Random(1)
    originals = [
        [random_text(10 * doc_id + i, 30) for i in range(10)] for doc_id in range(12)
    ]
    texts = ["\n".join(lines) for lines in originals]
    texts += [
        make_near_duplicate(lines, num_rewritten)
        for lines in originals
        for num_rewritten in (0, 1, 3)
    ]
    texts += [" ".join(lines) for lines in originals]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    batch_limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    existing_dirs = set(checkpoint_dir.glob("*"))
    with setting(spark, batch_limit_key, "12345678"):
        result = corpus_pipeline.run(spark, str(tmp_path))
        assert spark.conf.get(batch_limit_key) == "12345678"
    assert values(result, "doc_id", "n_chars") == [
        (doc_id, len(texts[doc_id])) for doc_id in range(12)
    ]
    assert len(set(checkpoint_dir.glob("*")) - existing_dirs) == 1


def test_empty_input(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
        "lossless",
    ]
    assert result.collect() == []
