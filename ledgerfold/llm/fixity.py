"""Fixity (data integrity) audit of WARC archive replicas using Merkle trees.

Each replica is hashed into a tree: records roll up into progressively wider offset ranges, then
files, then file hash buckets (``shelf``), and finally one root. Nodes are keyed by location rather
than ordinal position, so a missing record affects only its own branch. Matching roots mean the
replicas are identical. Otherwise the audit descends level by level, comparing only the children
of mismatched nodes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.frames import checkpoint_and_release_shuffles
from ledgerfold.llm.warc import compute_record_digests

_NUM_FILE_BUCKETS = 4_096
# Bucket offsets into 64 MiB, 2 MiB and 64 KiB ranges to bound each node's fan-out.
_RANGE_BITS = {"zone": 26, "section": 21, "block": 16}
_NODE_KEY_COLUMNS = ("shelf", "file", *_RANGE_BITS, "offset")


def _build_parent_nodes(nodes: DataFrame, depth: int) -> DataFrame:
    """Build the nodes at ``depth`` by hashing their children's sorted (key, digest) pairs."""
    children = F.sort_array(
        F.collect_list(F.struct(_NODE_KEY_COLUMNS[depth], "digest"))
    )
    digest = F.sha2(F.to_json(children), 256).alias("digest")
    return nodes.groupBy("replica", *_NODE_KEY_COLUMNS[:depth]).agg(digest)


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for all ``replicas``, stored as one DataFrame per level, roots first."""

    replicas: list[str]
    levels: list[DataFrame]

    @classmethod
    def build(
        cls, spark: SparkSession, replica_dirs: Mapping[str, str]
    ) -> MerkleForest:
        """Scan each replica once and build its tree. A replica with no records has no root."""
        if not replica_dirs:
            raise ValueError("there must be at least one replica")
        digest_dfs = (
            compute_record_digests(spark, path).withColumn("replica", F.lit(name))
            for name, path in replica_dirs.items()
        )
        range_cols = {
            name: F.shiftright("offset", bits) for name, bits in _RANGE_BITS.items()
        }
        key_cols = {
            "shelf": F.pmod(F.xxhash64("file"), F.lit(_NUM_FILE_BUCKETS)),
            **range_cols,
        }
        levels = [
            checkpoint_and_release_shuffles(
                reduce(DataFrame.unionByName, digest_dfs).withColumns(key_cols)
            )
        ]
        for depth in reversed(range(len(_NODE_KEY_COLUMNS))):
            levels.insert(
                0,
                checkpoint_and_release_shuffles(_build_parent_nodes(levels[0], depth)),
            )
        return cls(sorted(replica_dirs), levels)

    @property
    def roots(self) -> DataFrame:
        """The root ``digest`` of each ``replica``, covering all of its bytes."""
        return self.levels[0]

    def suspect_records(self) -> DataFrame:
        """Return the records in the 64 KiB ranges that differ between replicas."""
        is_mismatch = (F.count("*") < len(self.replicas)) | (
            F.min("digest") != F.max("digest")
        )
        nodes = self.roots
        for depth, children in enumerate(self.levels[1:]):
            key_cols = list(_NODE_KEY_COLUMNS[:depth])
            compared_df = nodes.groupBy(*key_cols).agg(is_mismatch.alias("differs"))
            mismatched_df = checkpoint_and_release_shuffles(
                compared_df.filter("differs")
            )
            if mismatched_df.isEmpty():
                return self.levels[-1].limit(0)
            nodes = (
                children.join(mismatched_df, key_cols, "left_semi")
                if key_cols
                else children
            )
        return nodes

    def findings(self) -> DataFrame:
        """Return one row per integrity problem, keyed by ``replica``, ``file`` and ``offset``.

        ``problem`` is ``missing`` if no record starts at that offset in the replica, and
        ``corrupt`` if the record fails its own checksum. A valid record is ``altered`` if it
        differs from the majority of valid copies, and ``disputed`` if there is no majority.
        ``repair_from`` names a replica in the majority. ``length``, ``record_id`` and ``url`` come
        from a majority copy, falling back to the first valid copy and then the first copy.

        Inserted or deleted bytes shift all later offsets, so the rest of that file is reported.
        """
        copy_struct = F.struct(
            "replica", "digest", "is_sound", "length", "record_id", "url"
        )
        copies = F.col("copies")
        by_location = self.suspect_records().groupBy("file", "offset")
        records = by_location.agg(
            F.sort_array(F.collect_list(copy_struct)).alias("copies")
        ).filter(
            (F.size(copies) < len(self.replicas))
            | (F.size(F.array_distinct(copies.digest)) > 1)
        )

        valid_copies = F.filter(copies, lambda c: c.is_sound)

        def has_majority(candidate: Column) -> Column:
            return 2 * F.size(
                F.filter(valid_copies, lambda c: c.digest == candidate.digest)
            ) > F.size(valid_copies)

        per_replica_df = records.select(
            "*",
            F.get(F.filter(valid_copies, has_majority), 0).alias("trusted"),
            F.explode(F.lit(self.replicas)).alias("replica"),
        )
        replica_copy = F.get(
            F.filter(copies, lambda c: c.replica == F.col("replica")), 0
        )
        majority_copy = F.col("trusted")
        problem = (
            F.when(replica_copy.isNull(), "missing")
            .when(~replica_copy.is_sound, "corrupt")
            .when(majority_copy.isNull(), "disputed")
            .when(replica_copy.digest != majority_copy.digest, "altered")
        )
        best_copy = F.coalesce(majority_copy, F.get(valid_copies, 0), copies[0])
        # Only report a record as missing if another replica has a valid copy of it.
        should_report = problem.isNotNull() & (
            replica_copy.isNotNull() | (F.size(valid_copies) > 0)
        )
        return per_replica_df.filter(should_report).select(
            "replica",
            "file",
            "offset",
            problem.alias("problem"),
            majority_copy.replica.alias("repair_from"),
            *(best_copy[name].alias(name) for name in ("length", "record_id", "url")),
        )


def audit_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Report differences between the given replicas; see :meth:`MerkleForest.findings`.

    Identical replicas, including empty ones, produce no findings.
    """
    return MerkleForest.build(spark, replica_dirs).findings()
