"""Command-line interface for the corpus operators. Each command reads one Parquet table and writes another."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from luxfield.llm import chat, piece_lattice, quality, url_filter
from luxfield.llm.decontamination import drop_contaminated
from luxfield.llm.exact_dedup import drop_exact_duplicates
from luxfield.llm.jaccard_join import Similarity, drop_near_duplicates
from luxfield.llm.page_differencing import extract_main_text
from luxfield.llm.piece_model import PieceModel
from luxfield.llm.substring_dedup import remove_repeated_passages
from luxfield.llm.suffix_dedup import remove_repeated_bytes
from luxfield.session import build_session


def filter_urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Filter pages by URL allow and block rules, falling back to a classifier trained on labelled URLs."""
    model = url_filter.train_url_model(pages.sparkSession.read.parquet(args.labels))
    rules = dict.fromkeys(args.allow, url_filter.ALLOW) | dict.fromkeys(
        args.block, url_filter.BLOCK
    )
    classified_df = url_filter.classify_urls(pages, model, rules)
    return classified_df.filter(classified_df["verdict"] == url_filter.ALLOW)


def extract_text(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main text of each page as a document."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop low-quality documents using a classifier trained on labelled documents."""
    model = quality.train_quality_model(
        docs, docs.sparkSession.read.parquet(args.labels)
    )
    return quality.drop_low_quality(docs, model, args.keep_from)


def drop_equal(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def drop_similar(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs, Similarity(percent=args.percent))


def cut_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove all but the first occurrence of each long repeated word sequence."""
    return remove_repeated_passages(docs, args.words)


def cut_bytes(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove all occurrences of each long repeated byte sequence."""
    return remove_repeated_bytes(docs, args.bytes)


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, docs.sparkSession.read.parquet(args.benchmark))


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize documents with a SentencePiece model."""
    return piece_lattice.encode(docs, PieceModel.load(args.vocabulary))


def format_chats(turns: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize conversations with a byte-level BPE rank file and add a loss mask."""
    return chat.format_chats(
        turns, chat.read_bpe_ranks(args.vocabulary), learn_stop=args.learn_stop
    )


PATH = {"required": True, "metavar": "PATH"}
RULES_OPTION = {"nargs": "*", "default": [], "metavar": "HOST/PATH"}

# Maps each command handler to its argparse options.
COMMANDS = {
    filter_urls: {"--labels": PATH, "--allow": RULES_OPTION, "--block": RULES_OPTION},
    extract_text: {},
    filter_quality: {
        "--labels": PATH,
        "--keep-from": {"type": float, "default": quality.MIN_QUALITY_SCORE},
    },
    drop_equal: {},
    drop_similar: {"--percent": {"type": int, "default": Similarity().percent}},
    cut_passages: {"--words": {"type": int, "default": 20}},
    cut_bytes: {"--bytes": {"type": int, "default": 400}},
    decontaminate: {"--benchmark": PATH},
    encode: {"--vocabulary": PATH},
    format_chats: {"--vocabulary": PATH, "--learn-stop": {"action": "store_true"}},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(prog="python -m luxfield.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.add_argument("source", help="the Parquet table to read")
        subparser.add_argument("target", help="a new folder to write to")
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)
    args.run(build_session().read.parquet(args.source), args).write.parquet(args.target)
