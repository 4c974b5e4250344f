"""Run a corpus query on a folder of tables and write its result as Parquet."""

from argparse import ArgumentParser

from casewatch.llm import queries
from casewatch.session import build_session

QUERIES = (
    queries.main_texts,
    queries.deduplicated_lines,
    queries.source_mix,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.benchmark_leaks,
    queries.benchmark_matches,
    queries.packed_pieces,
    queries.top_phrases,
)


def main(argv: list[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="casewatch.llm", description=__doc__)
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument(
        "--data", required=True, help="folder with one Parquet table per name"
    )
    parser.add_argument("--output", required=True, help="folder to write")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
