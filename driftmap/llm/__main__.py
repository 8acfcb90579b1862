"""Command-line entry point for the corpus jobs: ``python -m driftmap.llm <job> ...``."""

import functools

from pyspark.sql import DataFrame, SparkSession

from driftmap import cli
from driftmap.errors import InvalidInputError
from driftmap.llm import jobs
from driftmap.llm.surrogates import SECRET_KEY_CONF


def get_commands() -> dict[str, cli.Job]:
    """Return all jobs by name. ``pii_surrogates`` requires a secret key because its output is persisted."""

    @functools.wraps(jobs.pii_surrogates)
    def run_with_key_check(spark: SparkSession, **options) -> DataFrame:
        if not spark.conf.get(SECRET_KEY_CONF, ""):
            raise InvalidInputError(
                f"Set {SECRET_KEY_CONF}, or anyone could undo the surrogates."
            )
        return jobs.pii_surrogates(spark, **options)

    return cli.discover_commands(jobs) | {"pii_surrogates": run_with_key_check}


if __name__ == "__main__":
    cli.main(offered=get_commands())
