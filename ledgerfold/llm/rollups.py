"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so signed deltas can be applied without rescanning the corpus: an insert adds
a document's count, a delete subtracts it, and an update does both. Each batch processes only its
own rows plus one row per existing total.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.frames import unwrap_row, wrap_row
from ledgerfold.llm.tokens import Tokenizer
from ledgerfold.sources.paths import create_marker, list_names_descending

GROUP_COLUMNS = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("n_docs", "n_tokens")


def compute_token_counts(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Count tokens, returning one row per input row and tokenizer.

    Drops ``text`` and adds ``tokenizer`` and ``n_tokens``, overwriting columns with those names.
    Texts are not truncated, and null or empty texts have zero tokens. Duplicate rows are
    preserved, and empty input returns no rows.
    """
    counts_by_version = {
        tokenizer.version: tokenizer.count() for tokenizer in tokenizers
    }
    counts = F.map_from_arrays(
        F.lit(list(counts_by_version)), F.array(*counts_by_version.values())
    )
    rows = wrap_row(docs, counts=counts).select("row", F.explode_outer("counts"))
    return unwrap_row(rows, tokenizer=F.col("key"), n_tokens=F.col("value")).drop(
        "text"
    )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(F.col(name).cast("string") for name in GROUP_COLUMNS),
        F.lit(sign).cast("long").alias("n_docs"),
        (F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)) * sign).alias("n_tokens"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas for inserted documents from :func:`compute_token_counts` output."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents from :func:`compute_token_counts` output."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas for documents whose text, source or language has changed."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class _Commit(NamedTuple):
    number: int
    batch_id: str
    token: str

    @classmethod
    def parse(cls, name: str) -> _Commit:
        number, batch_id, token = name.split(".")
        return cls(int(number), bytes.fromhex(batch_id).decode(), token)

    @property
    def name(self) -> str:
        return f"{self.number:012d}.{self.batch_id.encode().hex()}.{self.token}"


@dataclass(frozen=True)
class TokenRollup:
    """Token totals persisted in ``folder``. Concurrent writers are not supported.

    Each batch writes a snapshot to its own directory, then commits by creating an empty marker
    file whose name identifies the snapshot and the batch. Failed batches therefore have no effect,
    and replayed batches are detected regardless of arrival order. :meth:`commit` can be passed
    directly to ``foreachBatch``.
    """

    spark: SparkSession
    folder: str

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [commit.batch_id for commit in self._commits()]

    def totals(self, after: str | int | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per group as of batch ``after`` (default: latest).

        A null source or language forms its own group. Groups with no documents left are omitted.
        """
        commits = self._commits()
        if after is not None:
            commits = commits[: self.batches().index(str(after)) + 1]
        if not commits:
            columns = (F.lit(None).alias(name) for name in (*GROUP_COLUMNS, "n_tokens"))
            return build_insert_deltas(self.spark.range(0).select(*columns))
        return self._read(commits[-1])

    def commit(self, changes: DataFrame, batch_id: str | int) -> bool:
        """Idempotently apply a batch of insert, delete and update deltas.

        Returns True if this call applied the batch, or False if it was already committed.
        Duplicate rows are each counted. A batch that would make a total negative is deleting
        data that was never counted, and is rejected in full. An empty batch is recorded without
        changing any totals.
        """
        committed_ids = self.batches()
        if str(batch_id) in committed_ids:
            return False
        sums = (F.sum(name).alias(name) for name in METRIC_COLUMNS)
        totals = changes.unionByName(self.totals()).groupBy(*GROUP_COLUMNS).agg(*sums)
        commit = _Commit(len(committed_ids), str(batch_id), uuid.uuid4().hex)
        totals.filter("n_docs != 0 OR n_tokens != 0").write.parquet(self._path(commit))
        invalid_row = self._read(commit).filter("n_docs <= 0 OR n_tokens < 0").first()
        if invalid_row:
            raise ValueError(
                f"batch {batch_id} does not fit what was counted: {invalid_row}"
            )
        create_marker(self.spark, f"{self.folder}/commits/{commit.name}")
        return True

    def _path(self, commit: _Commit) -> str:
        return f"{self.folder}/totals/{commit.token}"

    def _read(self, commit: _Commit) -> DataFrame:
        columns = [
            *(f"{name} string" for name in GROUP_COLUMNS),
            *(f"{name} bigint" for name in METRIC_COLUMNS),
        ]
        return self.spark.read.schema(", ".join(columns)).parquet(self._path(commit))

    def _commits(self) -> list[_Commit]:
        return sorted(
            map(
                _Commit.parse,
                list_names_descending(self.spark, f"{self.folder}/commits"),
            )
        )
