"""Audit replicas of web archives with Merkle trees, and locate the records that differ.

A tree's leaves are a file's records. Each internal node covers a fixed range of byte offsets and
hashes its children in order, so the trees of two replicas align even if one is missing records.
Trees are small, so they can be built where each replica is stored and compared elsewhere.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm import frames
from tillcast.llm.warc import index_records

# Size of a node's byte range at each level, from the parents of the leaves up to the root.
RANGE_BYTES = (1 << 16, 1 << 21, 1 << 26, 1 << 62)

_FILE_KEY = ["archive", "replica"]


@dataclass(frozen=True)
class Trees:
    """Leaf ``records`` from :func:`~tillcast.llm.warc.index_records`, and the ``levels`` above them.

    Each node has an ``archive``, a ``replica``, the start ``offset`` of its range, and a ``digest``.
    """

    records: DataFrame
    levels: Sequence[DataFrame]

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1]

    def union(self, other: "Trees") -> "Trees":
        levels = [left.union(right) for left, right in zip(self.levels, other.levels)]
        return Trees(self.records.union(other.records), levels)


def build_trees(archives_df: DataFrame) -> Trees:
    """Build a Merkle tree for each file in ``archives_df`` (``archive``, ``replica``, ``content``).

    Null names are treated as empty strings, and duplicate rows count once. Other columns are
    ignored regardless of their names. Empty input produces empty trees.
    """
    key_columns = {
        name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in _FILE_KEY
    }
    records_df = frames.store(index_records(archives_df.withColumns(key_columns)))
    levels = [records_df]
    for width in RANGE_BYTES:
        children = F.array_sort(F.collect_set(F.struct("offset", "digest")))
        serialized_children = F.transform(
            children, lambda child: F.concat_ws(":", child.offset, child.digest)
        )
        grouped_nodes = levels[-1].groupBy(
            *_FILE_KEY, _range_start(width).alias("offset")
        )
        digest = F.sha2(F.array_join(serialized_children, ","), 256)
        levels.append(frames.store(grouped_nodes.agg(digest.alias("digest"))))
    return Trees(records_df, levels[1:])


def audit(trees: Trees, replicas: Sequence[str]) -> DataFrame:
    """Compare ``replicas`` and return one row per finding, plus one row per intact file.

    The columns are ``archive``, ``replica``, ``root`` and ``status``. Findings also populate
    ``offset``, ``length``, ``record_id`` and ``target_uri``. Only branches with mismatched digests
    are traversed. Where replicas disagree at an offset, the valid record held by the most replicas
    is canonical, and each replica without it gets a status:

    - ``unreadable``, ``bad digest`` or ``empty``: its bytes at that offset fail integrity checks;
    - ``displaced``: its record is valid but at the wrong offset, e.g. after lost or inserted bytes;
    - ``missing``: it lacks the canonical record; the row gives the location in the other replicas;
    - ``differs``: its record is valid but loses the vote or ties with another valid record.

    Corrupt bytes that are identical in every replica holding the file are reported as
    ``shared damage``, meaning no valid copy exists. A file absent from a replica produces one
    ``missing file`` row, and a file with no findings is ``intact``.
    """
    roots_df = trees.roots.where(F.col("replica").isin(*replicas))
    holders_df = roots_df.groupBy("archive").agg(
        F.collect_set("replica").alias("holders")
    )
    branches_df = holders_df.withColumn("branch", F.lit(0).cast("long"))
    for nodes_df, parent_width in zip(
        trees.levels[::-1], (RANGE_BYTES[-1], *RANGE_BYTES[::-1])
    ):
        mismatches_df = _find_mismatches(
            _select_child_nodes(nodes_df, branches_df, parent_width)
        )
        branches_df = frames.store(
            mismatches_df.select("archive", "holders", F.col("offset").alias("branch"))
        )
    findings_df = _classify_records(
        frames.store(
            _select_child_nodes(trees.records, branches_df, RANGE_BYTES[0]).distinct()
        )
    )
    findings_df = findings_df.union(
        _find_shared_corruption(trees.records, holders_df).select(findings_df.columns)
    )

    expected_df = holders_df.select(
        "archive", F.explode(F.lit(list(replicas))).alias("replica")
    )
    files_df = expected_df.join(
        roots_df.select(*_FILE_KEY, F.col("digest").alias("root")), _FILE_KEY, "left"
    )
    default_status = F.when(F.col("root").isNull(), "missing file").otherwise("intact")
    return files_df.join(findings_df, _FILE_KEY, "left").withColumn(
        "status", F.coalesce("status", default_status)
    )


def _range_start(width: int) -> Column:
    return F.col("offset") - F.col("offset") % width


def _select_child_nodes(
    nodes_df: DataFrame, branches_df: DataFrame, width: int
) -> DataFrame:
    """Select the nodes within the ranges of ``branches_df`` and add their file's ``holders``."""
    children_df = nodes_df.withColumn("branch", _range_start(width)).join(
        branches_df, ["archive", "branch"]
    )
    return children_df.where(F.array_contains("holders", F.col("replica"))).drop(
        "branch"
    )


def _find_mismatches(nodes_df: DataFrame) -> DataFrame:
    offset_stats_df = nodes_df.groupBy("archive", "holders", "offset").agg(
        (F.min("digest") < F.max("digest")).alias("mixed"),
        F.size(F.collect_set("replica")).alias("present"),
    )
    return offset_stats_df.where(
        F.col("mixed") | (F.col("present") < F.size("holders"))
    )


def _find_shared_corruption(records_df: DataFrame, holders_df: DataFrame) -> DataFrame:
    corrupt_df = (
        records_df.where(F.col("condition") != "sound")
        .distinct()
        .join(holders_df, "archive")
    )
    copy_count = F.count("*").over(Window.partitionBy("archive", "offset", "digest"))
    return (
        corrupt_df.where(F.array_contains("holders", F.col("replica")))
        .withColumns({"copies": copy_count, "status": F.lit("shared damage")})
        .where(F.col("copies") == F.size("holders"))
    )


def _classify_records(records_df: DataFrame) -> DataFrame:
    """Assign a status to each faulty or missing record in the mismatched ranges."""
    offset_key = ["archive", "offset"]
    version_key = ["archive", "offset", "digest"]
    records_df = records_df.join(
        _find_mismatches(records_df).select(offset_key), offset_key
    )
    is_valid = F.col("condition") == "sound"
    votes = F.when(
        is_valid, F.count("*").over(Window.partitionBy(version_key))
    ).otherwise(0)
    records_df = records_df.withColumn("votes", votes)

    # A displaced record's canonical offset is the one with the most votes; ties go to the lowest.
    digest_window = Window.partitionBy("archive", "digest")
    canonical_offset = F.min_by("offset", F.struct(-F.col("votes"), "offset")).over(
        digest_window
    )
    records_df = records_df.withColumns(
        {
            "at_home": F.col("offset") == canonical_offset,
            "owners": F.collect_set("replica").over(digest_window),
        }
    )
    candidate_votes = F.when(is_valid & F.col("at_home"), F.col("votes"))
    records_df = records_df.withColumn(
        "most", F.max(candidate_votes).over(Window.partitionBy(offset_key))
    )
    top_digests = F.collect_set(
        F.when(candidate_votes == F.col("most"), F.col("digest"))
    )
    present_replica = F.when(~is_valid | F.col("at_home"), F.col("replica"))
    records_df = records_df.withColumns(
        {
            "good": top_digests.over(Window.partitionBy(offset_key))
            == F.array("digest"),
            "present": F.collect_set(present_replica).over(
                Window.partitionBy(offset_key)
            ),
        }
    )

    detail_columns = ["offset", "length", "record_id", "target_uri"]
    mismatch_status = F.when(F.col("at_home"), "differs").otherwise("displaced")
    status = F.when(is_valid, mismatch_status).otherwise(F.col("condition"))
    faulty_df = records_df.where(~F.col("good")).select(
        *_FILE_KEY, status.alias("status"), *detail_columns
    )
    missing_replicas = F.array_except("holders", F.array_union("owners", "present"))
    missing_df = records_df.where("good").select(
        "archive",
        F.explode(missing_replicas).alias("replica"),
        F.lit("missing").alias("status"),
        *detail_columns
    )
    return faulty_df.union(missing_df.distinct())
