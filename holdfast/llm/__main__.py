"""Run a corpus query from the command line: python -m holdfast.llm <query> --input <tables> --output <folder>."""

import argparse
from collections.abc import Sequence

from holdfast.llm import queries
from holdfast.session import start_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.host_quality,
        queries.quality_grades,
        queries.toxicity_scores,
        queries.secret_spans,
        queries.personal_data_spans,
        queries.deduplicated_lines,
        queries.near_duplicate_groups,
        queries.benchmark_leaks,
        queries.token_shards,
        queries.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m holdfast.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder that holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](start_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
