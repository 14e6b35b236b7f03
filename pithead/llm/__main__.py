"""Apply one corpus operator to a Parquet table of documents, from a shell or with spark-submit."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pithead.llm.byte_pairs import BytePairEncoder
from pithead.llm.decontamination import find_contamination
from pithead.llm.fingerprints import build_lexicon, fingerprint_documents
from pithead.llm.line_dedup import remove_frequent_lines
from pithead.llm.quality import drop_low_quality
from pithead.llm.secret_scan import (
    RandomnessModel,
    build_labelled_samples,
    scan_secrets,
)
from pithead.llm.sentence_pieces import SentencePieces
from pithead.llm.sharding import write_shards
from pithead.llm.simhash import drop_near_duplicates
from pithead.llm.suffix_dedup import remove_repeated_spans
from pithead.llm.token_shards import write_token_shards
from pithead.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the operator and write its result. Exceptions propagate."""
    args = _build_parser().parse_args(argv)
    result = args.command(build_session().read.parquet(args.documents), args)
    if isinstance(result, DataFrame):
        result.write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m pithead.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (command, options) in COMMANDS.items():
        command_parser = subparsers.add_parser(name, help=command.__doc__)
        command_parser.add_argument("documents", help="the Parquet table to read")
        command_parser.add_argument("output", help="a new folder for the result")
        for option, kwargs in options.items():
            command_parser.add_argument(option, **kwargs)
        command_parser.set_defaults(command=command)
    return parser


def _run_quality_filter(docs: DataFrame, given: argparse.Namespace) -> DataFrame:
    """filter documents with a quality model trained on trusted documents"""
    return drop_low_quality(docs, docs.sparkSession.read.parquet(given.trusted))


def _run_secret_scan(docs: DataFrame, given: argparse.Namespace) -> DataFrame:
    """annotate documents with the spans of detected credentials"""
    samples_df = (
        docs.sparkSession.read.parquet(given.samples)
        if given.samples
        else build_labelled_samples(docs)
    )
    return scan_secrets(docs, RandomnessModel.train(samples_df))


def _run_line_dedup(docs: DataFrame, given: argparse.Namespace) -> DataFrame:
    """remove lines that occur in many documents"""
    return remove_frequent_lines(docs, given.min_documents)


def _run_fingerprinting(docs: DataFrame, _: argparse.Namespace) -> DataFrame:
    """compute each document's I-Match fingerprint"""
    return fingerprint_documents(docs, build_lexicon(docs))


def _run_near_dedup(docs: DataFrame, given: argparse.Namespace) -> DataFrame:
    """keep one document per near-duplicate cluster"""
    return drop_near_duplicates(docs, given.shingle_words, given.max_distance)


def _run_substring_dedup(docs: DataFrame, given: argparse.Namespace) -> DataFrame:
    """add duplicate substring spans and the bytes left after removing them"""
    return remove_repeated_spans(docs, given.min_bytes)


def _run_decontamination(docs: DataFrame, given: argparse.Namespace) -> DataFrame:
    """add benchmark overlap spans and the text left after removing them"""
    return find_contamination(
        docs, docs.sparkSession.read.parquet(given.benchmark), given.window_words
    )


def _run_sharding(docs: DataFrame, given: argparse.Namespace) -> None:
    """write shards of approximately equal byte size"""
    write_shards(docs, given.output, given.shards)


def _run_encode(docs: DataFrame, given: argparse.Namespace) -> DataFrame:
    """encode text as SentencePiece token ids"""
    return SentencePieces(docs.sparkSession, given.model).encode(docs)


def _run_decode(docs: DataFrame, given: argparse.Namespace) -> DataFrame:
    """decode SentencePiece token ids to text"""
    return SentencePieces(docs.sparkSession, given.model).decode(docs)


def _run_token_sharding(docs: DataFrame, given: argparse.Namespace) -> None:
    """write binary token sequences in training order"""
    write_token_shards(
        docs,
        given.output,
        BytePairEncoder(given.ranks),
        given.key,
        given.sequence_length,
    )


def _required_option(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _int_option(default: int) -> dict:
    return {"type": int, "default": default, "help": "default: %(default)s"}


COMMANDS = {
    "quality": (
        _run_quality_filter,
        {
            "--trusted": _required_option(
                "a Parquet table with the doc_id of each trusted document"
            )
        },
    ),
    "secrets": (
        _run_secret_scan,
        {"--samples": {"help": "a Parquet table of sample and is_random to train on"}},
    ),
    "lines": (_run_line_dedup, {"--min-documents": _int_option(10)}),
    "fingerprints": (_run_fingerprinting, {}),
    "near-copies": (
        _run_near_dedup,
        {"--shingle-words": _int_option(4), "--max-distance": _int_option(4)},
    ),
    "repeats": (_run_substring_dedup, {"--min-bytes": _int_option(100)}),
    "contamination": (
        _run_decontamination,
        {
            "--benchmark": _required_option("a Parquet table of item_id and text"),
            "--window-words": _int_option(13),
        },
    ),
    "shards": (_run_sharding, {"--shards": _int_option(24)}),
    "encode": (
        _run_encode,
        {"--model": _required_option("a SentencePiece model file")},
    ),
    "decode": (
        _run_decode,
        {"--model": _required_option("a SentencePiece model file")},
    ),
    "token-shards": (
        _run_token_sharding,
        {
            "--ranks": _required_option("a .tiktoken vocabulary"),
            "--key": _required_option("any text; it selects the order"),
            "--sequence-length": _int_option(2048),
        },
    ),
}

if __name__ == "__main__":
    main()
