"""Command line: ``python -m packetloom.llm <report> <data_dir> <output>`` writes ``<output>/<report>`` as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from packetloom.llm import queries
from packetloom.session import build_session
from packetloom.storage.exports import export_parquet
from packetloom.storage.scratch import scratch_scope

REPORTS = (
    queries.url_verdicts,
    queries.page_texts,
    queries.document_languages,
    queries.near_duplicate_documents,
    queries.repeated_passage_report,
    queries.nearest_embeddings,
    queries.mixed_documents,
    queries.packed_pieces,
    queries.token_file_contents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="packetloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    with scratch_scope():
        export_parquet(
            args.report(build_session(), args.data_dir),
            args.output,
            args.report.__name__,
        )


if __name__ == "__main__":
    main()
