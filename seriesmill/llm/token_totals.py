"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Totals are additive, so a change never needs a recount of the corpus: an added
document counts up, a removed one counts down, and a revised one does both, with
its old and its new row.  Every batch is summed before it is written and takes
effect by one commit record.  A batch that is sent again, or that failed half-way
and is repeated, counts once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.packing import default_vocabulary, encoder

KEYS = ["source", "lang", "tokenizer"]
DELTA_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch_id string, attempt string"
COMMIT_SCHEMA = "batch_id string, attempt string, committed_at timestamp"


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``source``, ``lang`` and ``tokens`` of every row; a NULL or empty text has 0 tokens."""
    vocabulary = vocabulary or default_vocabulary()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_to_numpy
        for batch in batches:
            n = [len(encode(t, disallowed_special=())) if t else 0 for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n, pa.int64())], ["source", "lang", "tokens"])

    return docs.select(*[F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")]).mapInArrow(
        count, "source string, lang string, tokens long")


class TokenTotals:
    """Totals kept in a folder that all executors can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        for name, schema in (("deltas", DELTA_SCHEMA), ("commits", COMMIT_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.folder}/{name}")

    def _commits(self) -> DataFrame:
        """The attempt that counts for each batch: the first one committed."""
        return (self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.folder}/commits").groupBy("batch_id")
                .agg(F.min(F.struct("committed_at", "attempt")).alias("first"))
                .select("batch_id", F.col("first.attempt").alias("attempt")))

    def commit(self, batch_id: str, added: DataFrame | None = None, removed: DataFrame | None = None,
               vocabulary: str | None = None) -> bool:
        """Apply one batch; False if it had been applied before.

        ``added`` and ``removed`` hold ``text``, ``source`` and ``lang`` of the documents
        that come and go.  A revised document is in both, new in one and old in the other.
        """
        if self._commits().where(F.col("batch_id") == batch_id).head(1):
            return False
        vocabulary = vocabulary or default_vocabulary()
        attempt, signed = uuid.uuid4().hex, None
        for rows, sign in ((added, 1), (removed, -1)):
            if rows is not None:
                part = token_counts(rows, vocabulary).select(
                    "source", "lang", F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
                signed = part if signed is None else signed.unionByName(part)
        if signed is not None:
            version = os.path.splitext(os.path.basename(vocabulary))[0]
            (signed.groupBy("source", "lang").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
             .select("source", "lang", F.lit(version).alias("tokenizer"), "documents", "tokens",
                     F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
             .write.mode("append").parquet(f"{self.folder}/deltas"))
        (self.spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"),
                                    F.current_timestamp().alias("committed_at"))
         .write.mode("append").parquet(f"{self.folder}/commits"))
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer; groups that have lost all documents are left out."""
        deltas = self.spark.read.schema(DELTA_SCHEMA).parquet(f"{self.folder}/deltas")
        return (deltas.join(self._commits(), ["batch_id", "attempt"], "left_semi").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))
