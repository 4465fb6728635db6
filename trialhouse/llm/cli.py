"""Jobs that prepare training data from a corpus."""

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from trialhouse.llm import queries
from trialhouse.llm.token_files import write_token_files
from trialhouse.llm.tokens import Vocabulary
from trialhouse.llm.warc_reader import read_warc
from trialhouse.llm.warc_writer import write_warc
from trialhouse.session import build_session

_REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and name[0] != "_"
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    if args.command == "write-tokens":
        vocabulary = Vocabulary(args.tokenizer.read_text("utf-8"), args.end_id)
        write_token_files(spark.read.parquet(args.input), args.output, vocabulary)
    elif args.command == "write-warc":
        write_warc(spark.read.parquet(args.input), args.output, args.gzip)
    elif args.command == "read-warc":
        read_warc(spark, args.input, strict=not args.lenient).write.parquet(args.output)
    else:
        _REPORTS[args.command](spark, args.input).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trialhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, input_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="a new folder")
        return subparser

    tokens_parser = add_command(
        "write-tokens", "Write token files.", "Parquet with doc_id and text"
    )
    tokens_parser.add_argument(
        "--tokenizer", type=Path, required=True, help="a tokenizers JSON file"
    )
    tokens_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    write_warc_parser = add_command(
        "write-warc", "Write WARC archives.", "Parquet with page_id, url and html"
    )
    write_warc_parser.add_argument(
        "--gzip", action="store_true", help="compress each record"
    )
    read_warc_parser = add_command(
        "read-warc", "Store the records of archives as Parquet.", "their folder"
    )
    read_warc_parser.add_argument(
        "--lenient", action="store_true", help="read damaged files in part"
    )
    for name, report in _REPORTS.items():
        add_command(name, report.__doc__, "the folder of the corpus tables")
    return parser
