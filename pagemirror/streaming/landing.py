"""Streaming ingestion of API responses into the landing area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.config import REQUEST_KEY
from pagemirror.operators.envelopes import validate_responses, get_first_valid_responses
from pagemirror.runtime.frames import cached
from pagemirror.sources.tables import RunTable
from pagemirror.sources.warehouse import Environment
from pagemirror.streaming.job import StreamJob

_BAD_RESPONSE_SCHEMA = (
    "run_id bigint, listing_id bigint, page_nr int, attempt int, logged_at timestamp_ntz,"
    " http_status int, fetch_error string, body string"
)


class LandingStream(StreamJob):
    """Lands each page's first valid response in an environment and quarantines invalid responses.

    Pages are deduplicated against the landing area itself, so there is no streaming state to
    expire and duplicates are detected however late they arrive.
    """

    def __init__(self, environment: Environment):
        super().__init__(environment.folder / "streams" / "landing", environment.layout)
        self.landing = environment.landing
        self.set_aside = RunTable(self.folder / "set_aside", _BAD_RESPONSE_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return validate_responses(stream_df, self.layout)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as responses_df:
            invalid_df = responses_df.dropna(subset="fetch_error").dropDuplicates(
                REQUEST_KEY
            )
            self.set_aside.append(invalid_df, batch_id)
            run_ids = responses_df.agg(F.collect_set("run_id")).first()[0]
            new_pages_df = self.landing.not_landed(
                run_ids, get_first_valid_responses(responses_df)
            )
            self.landing.append(new_pages_df)
