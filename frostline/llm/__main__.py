"""Run a text operator on a directory of tables: ``python -m frostline.llm QUERY --tables FOLDER``."""

import argparse
from collections.abc import Sequence

from frostline.llm import queries
from frostline.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_scores,
        queries.formatted_conversations,
        queries.bpe_round_trip,
        queries.nearest_vectors,
        queries.warc_round_trip,
        queries.near_duplicate_groups,
        queries.quality_verdicts,
        queries.source_mixture,
        queries.personal_data_spans,
        queries.token_file_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m frostline.llm", description="Text operators on Spark."
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--tables", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output",
        help="new folder for the rows as Parquet; without it, a preview is shown",
    )
    args = parser.parse_args(argv)
    df = QUERIES[args.name](build_session(), args.tables)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


if __name__ == "__main__":
    main()
