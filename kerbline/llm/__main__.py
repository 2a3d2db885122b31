"""Run a corpus job from the command line."""

import argparse

from kerbline.llm import jobs
from kerbline.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.archived_pages,
        jobs.main_texts,
        jobs.quality_verdicts,
        jobs.duplicate_classes,
        jobs.document_fingerprints,
        jobs.personal_data,
        jobs.source_mix,
        jobs.token_counts,
        jobs.bpe_round_trip,
        jobs.packed_tokens,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kerbline.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder of the documents, labels and pages tables"
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--output",
        help="the new folder for the files of archived_pages or packed_tokens",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    if bool(args.output) != (job in (jobs.archived_pages, jobs.packed_tokens)):
        parser.error(
            "--output is needed by archived_pages and packed_tokens, and only by them"
        )

    result = job(build_session(args.master), args.data, *filter(None, [args.output]))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
