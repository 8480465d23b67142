import random
import string

import pytest

import corpus_pipeline
from taskloom.llm.stages import run_stages
from tests.compare import values


def random_text(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, random_text(0, 20))], "item_id long, text string")


def test_each_stage_processes_previous_stage_output(
    spark, documents, folder, benchmark, odd_rows, out
):
    # The email address is synthetic.
    input_texts = {
        1: random_text(1, 3000),
        2: random_text(1, 3000),
        3: random_text(1, 3001),
        4: "spam " * 50,
        5: f"{random_text(5)} {random_text(0, 13)}",
        6: f"{random_text(6)} kim@example.com",
        **{n: f"Back to top\n{random_text(n)}" for n in range(10, 16)},
    }
    docs = documents(*input_texts.items(), (1, input_texts[1]), *odd_rows)
    pieces = corpus_pipeline.run(
        spark, folder(documents=docs, benchmark=benchmark), out
    )
    *stages, _ = (
        spark.read.parquet(f"{out}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    )

    assert [stage.columns for stage in stages] == [docs.columns] * 4
    ids_by_stage = [[n for n in values(stage, "doc_id") if n < 10] for stage in stages]
    assert ids_by_stage == [[1, 1, 2, 3, 5, 6], [1, 5, 6], [1, 6], [1, 6]]
    texts = {
        1: input_texts[1],
        6: f"{random_text(6)} [EMAIL]",
        **{n: random_text(n) for n in range(10, 16)},
    }
    expected = [(n, text, len(text)) for n, text in texts.items()]
    assert values(stages[-1], "doc_id", "text", "n_chars") == expected
    assert values(pieces.where("start = 0"), "doc_id") == list(texts)


def test_empty_input_returns_no_pieces(spark, documents, folder, benchmark):
    assert corpus_pipeline.run(
        spark, folder(documents=documents(), benchmark=benchmark)
    ).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, documents, folder, out):
    def failing_stage(spark, docs, data_dir):
        return docs.selectExpr(
            "assert_true(doc_id < 0, 'stopped by the test') IS NULL AS never"
        )

    input_dir = folder(documents=documents("a", "b", "c"))
    first = ("first", lambda spark, docs, data_dir: docs.where("doc_id > 0"))
    with pytest.raises(Exception, match="stopped by the test"):
        run_stages(spark, [first, ("second", failing_stage)], input_dir, out)
    second = ("second", lambda spark, docs, data_dir: docs)
    assert values(
        run_stages(spark, [("first", failing_stage), second], input_dir, out), "doc_id"
    ) == [1, 2]
