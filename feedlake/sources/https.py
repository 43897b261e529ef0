"""HTTPS transport that calls the live provider APIs from the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from feedlake.schemas import INT, PROVIDER_1, PROVIDER_2, TEXT, TIME, record
from feedlake.session import register_pickle_by_value
from feedlake.sources.endpoints import Endpoint
from feedlake.sources.fetch import REPLY
from feedlake.sources.https_client import Client, Provider

# Name of each provider's API key query parameter, if it requires one.
KEY_PARAMETERS = {PROVIDER_1: None, PROVIDER_2: "APIkey"}

REPLIES_PER_BATCH = 64
RESPONSE = record(fetched_at=TIME, status=INT, body=TEXT, error=TEXT)


def configured_providers(spark: SparkSession, **options) -> list[Provider]:
    """Return both providers, with hosts from ``spark.feedlake.<name>.host`` and keys from ``FEEDLAKE_<NAME>_KEY``."""
    return [
        Provider(
            name,
            spark.conf.get(f"spark.feedlake.{name.lower()}.host", None),
            f"FEEDLAKE_{name}_KEY",
            key_parameter,
            **options,
        )
        for name, key_parameter in KEY_PARAMETERS.items()
    ]


class HttpsTransport:
    """Transport that runs up to ``concurrency`` tasks per endpoint, each sending requests sequentially.

    A failed request is recorded with its error and does not abort the others. Requests to a provider
    with no host or API key are skipped and returned with a null ``reply_id`` and an explanatory error.
    """

    def __init__(
        self, providers: Sequence[Provider], concurrency: int = 8, max_attempts: int = 2
    ):
        self.providers = {provider.name: provider for provider in providers}
        self.concurrency = concurrency
        self.max_attempts = max_attempts

    def send(self, endpoint: Endpoint, requests: DataFrame, attempt: int) -> DataFrame:
        register_pickle_by_value(Client)
        provider = self.providers[endpoint.provider]
        requests_with_url = requests.withColumn("url", endpoint.url()).repartition(
            self.concurrency, "url"
        )
        schema = record(requests_with_url.schema, RESPONSE)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(Client(provider)) as client:
                for batch in batches:
                    if attempt > 1:
                        client.back_off()
                    for offset in range(0, batch.num_rows, REPLIES_PER_BATCH):
                        request_rows = batch.slice(
                            offset, REPLIES_PER_BATCH
                        ).to_pylist()
                        reply_rows = [
                            request | client.get(request["url"])
                            for request in request_rows
                        ]
                        yield pa.RecordBatch.from_pylist(
                            reply_rows, schema=arrow_schema
                        )

        was_sent = F.col("fetched_at").isNotNull()
        reply_id = F.when(
            was_sent,
            F.shiftrightunsigned(F.xxhash64("url", "fetched_at", F.lit(attempt)), 1),
        )
        replies = requests_with_url.mapInArrow(fetch_partition, schema).withColumn(
            "reply_id", reply_id
        )
        return replies.select(*requests.columns, *REPLY.names)
