"""Run one corpus query over a dataset, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from rxmirror.llm import plans
from rxmirror.session import get_session

QUERIES = (
    plans.quality_scores,
    plans.exact_duplicates,
    plans.simhash_groups,
    plans.secret_spans,
    plans.token_counts,
    plans.piece_encodings,
    plans.source_mix,
    plans.formatted_chats,
    plans.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m rxmirror.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "dataset", help="the folder with the tables, as <table>.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
