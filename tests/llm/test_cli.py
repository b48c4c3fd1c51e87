"""End-to-end CLI tests in which each command reads the previous command's output."""

from __future__ import annotations

from luxfield.llm.chat_audit import VOCABULARY_FILE
from luxfield.llm.cli import main
from luxfield.llm.queries import PIECE_MODEL_FILE
from luxfield.llm.vocabularies import vocabulary_path
from tests.llm.corpora import table


def test_chained_commands_convert_web_pages_to_token_ids(spark, tmp_path):
    # Synthetic pages, chosen so that each filtering command drops one.
    texts = [
        "One small story.",
        "Ads.",
        "$$$ !!! ###",
        "Onesmall story.",
        "one small story.",
        "An exam question.",
    ]
    hosts = ["a.example", "ads.example", *["a.example"] * 4]
    pages = [
        (i, f"http://{host}/{i}", f"<p>{text}")
        for i, (host, text) in enumerate(zip(hosts, texts))
    ]
    inputs = {
        "pages": table(spark, pages, "page_id long, url string, html string"),
        "urls": table(spark, [], "url string, verdict string"),
        "labels": table(
            spark, [(i, int(i != 2)) for i in range(6)], "doc_id long, quality int"
        ),
        "items": table(spark, [(1, "an exam question")], "item_id long, text string"),
    }
    for name, df in inputs.items():
        df.write.parquet(f"{tmp_path}/{name}")
    commands = [
        ["filter-urls", "--labels", f"{tmp_path}/urls", "--block", "ads.example/"],
        ["extract-text"],
        ["filter-quality", "--labels", f"{tmp_path}/labels", "--keep-from", "0.5"],
        ["drop-equal"],
        ["drop-similar"],
        ["cut-passages"],
        ["decontaminate", "--benchmark", f"{tmp_path}/items"],
        ["encode", "--vocabulary", vocabulary_path(PIECE_MODEL_FILE)],
    ]
    data_path, row_counts = f"{tmp_path}/pages", []
    for name, *options in commands:
        main([name, data_path, data_path := f"{tmp_path}/{name}", *options])
        row_counts.append(spark.read.parquet(data_path).count())
    assert row_counts == [5, 5, 4, 3, 2, 2, 1, 1]
    assert spark.read.parquet(data_path).selectExpr(
        "doc_id", "size(token_ids)"
    ).first() == (0, 4)


def test_format_chats_writes_one_masked_sequence_per_conversation(
    spark, sample_dir, tmp_path
):
    turns_path = f"{sample_dir}/conversations.parquet"
    main(
        [
            "format-chats",
            turns_path,
            f"{tmp_path}/out",
            "--vocabulary",
            vocabulary_path(VOCABULARY_FILE),
        ]
    )
    sequences_df = spark.read.parquet(f"{tmp_path}/out").filter(
        "size(token_ids) = size(loss_mask)"
    )
    assert (
        sequences_df.count()
        == spark.read.parquet(turns_path).select("conv_id").distinct().count()
    )
