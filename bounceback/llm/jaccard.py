"""An exact Jaccard self-join of documents on word shingles.

1. Identical shingle sets are deduplicated, however many documents share them.
2. ``shingle_index`` generates candidate pairs of families, pruning blocks by position.
3. Each family's sets are packed into groups of bounded size, stored as an anchor set plus deltas.
   Sets are compared within each group and across candidate pairs, and each set's overlaps are
   derived from those of its anchor.

There is no cap on list length, family size or matches per set. Only candidate texts are re-read.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.columns import quoted
from bounceback.llm.arrays import to_list_array, to_struct_array
from bounceback.llm.components import connected_components, local_components
from bounceback.llm.shingle_index import (
    FINGERPRINT_COLUMNS,
    find_candidate_family_pairs,
    find_dissimilar_sets,
    summarize_shingle_sets,
)
from bounceback.llm.shingles import SetGroup, ShingleSimilarity
from bounceback.llm.texts import sanitize_text
from bounceback.operators.skew import salted_join
from bounceback.sources.scratch import materialize
from bounceback.sources.sizing import broadcast_if_fits

NEAR_DUPLICATE_SIMILARITY = ShingleSimilarity(width=5, percent=80)

# Target number of sets per group. Groups hold fewer if their sets exceed ``_TYPICAL_SET_SIZE``.
SETS_PER_GROUP = 256
_TYPICAL_SET_SIZE = 1024

# Sets with the same ``settled`` value, other than ``_UNSETTLED``, need no comparison: they are
# either already in the same component or both returned by ``find_dissimilar_sets``.
_UNSETTLED, _DISTANT = -1, -2

_SET_GROUP_SCHEMA = (
    "struct<" + ", ".join(f"{name}: array<bigint>" for name in SetGroup._fields) + ">"
)
_LINKS_SCHEMA = "array<struct<left: bigint, right: bigint, jaccard: double>>"


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity self-join, exposed as pairs, connected components or deduplicated rows.

    Texts without words match nothing. Each row is matched on its own text, even if its id is
    null or duplicated.
    """

    _documents: DataFrame
    _similarity: ShingleSimilarity
    _group_sets: int
    _rows: DataFrame
    _sets: DataFrame
    _family_pairs: DataFrame
    _candidates: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        similarity: ShingleSimilarity = NEAR_DUPLICATE_SIMILARITY,
        group_sets: int = SETS_PER_GROUP,
    ) -> "JaccardJoin":
        """Index the documents. They are read up to four times and must not change between reads."""
        rows = summarize_shingle_sets(documents, similarity)
        sets = materialize(
            rows.where("size > 0")
            .groupBy(*FINGERPRINT_COLUMNS, "family", "size")
            .agg(F.min(_row_key()).alias("first"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        family_pairs = materialize(find_candidate_family_pairs(rows, similarity))
        paired_families = _explode_families(family_pairs).withColumn(
            "is_paired", F.lit(True)
        )
        candidate_families = (
            paired_families.union(sets.select("family", F.lit(False)))
            .groupBy("family")
            .agg(F.count("*").alias("mentions"), F.max("is_paired").alias("is_paired"))
            .where("mentions > 1")
        )
        candidates = sets.join(candidate_families, "family").withColumn(
            "settled", F.lit(_UNSETTLED)
        )
        return cls(
            documents, similarity, group_sets, rows, sets, family_pairs, candidates
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id`` (min id with that set)."""
        rows = self._rows_with(
            self._sets.select(*FINGERPRINT_COLUMNS, F.col("first").alias("leader"))
        )
        return rows.selectExpr(
            "doc_id", "size as n_shingles", "leader.doc_id as class_id"
        )

    def pairs(self) -> DataFrame:
        """Return ``class_id``, ``other_class_id`` and ``jaccard`` for all similar, distinct sets.

        Output is quadratic in the size of a near-duplicate cluster; ``components`` avoids this.
        """
        groups = self._groups(self._candidates, spanning=False)
        links = self._links(groups, groups, spanning=False)
        for side in ("left", "right"):
            doc_ids = self._sets.select("set_id", "first.doc_id").toDF(
                side, f"{side}_id"
            )
            links = links.join(doc_ids, side)
        sorted_ids = F.array_sort(F.array("left_id", "right_id"))
        return links.select(
            sorted_ids[0].alias("class_id"),
            sorted_ids[1].alias("other_class_id"),
            "jaccard",
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (min reachable id)."""
        rows = self._rows_with(self._component_leaders())
        return rows.selectExpr(
            "doc_id", "size as n_shingles", "leader.doc_id as component_id"
        )

    def without_duplicates(self) -> DataFrame:
        """Keep the row with the smallest id in each component, plus all rows without words."""
        duplicate_keys = materialize(
            self._rows_with(self._component_leaders())
            .where("size > 0")
            .groupBy(
                _row_key().alias("key"), (_row_key() == F.col("leader")).alias("leads")
            )
            .count()
            .where("not leads or count > 1")
        )
        row_struct = F.struct(*map(quoted, self._documents.columns)).alias("row")
        keyed_rows = self._documents.select(_document_key().alias("key"), row_struct)
        deduplicated = keyed_rows.join(
            broadcast_if_fits(duplicate_keys.select("key")), "key", "anti"
        )
        repeated_leaders = duplicate_keys.where("leads").select("key")
        if not repeated_leaders.isEmpty():
            leader_rows = keyed_rows.join(
                broadcast_if_fits(repeated_leaders), "key"
            ).dropDuplicates(["key"])
            deduplicated = deduplicated.union(leader_rows)
        return deduplicated.select("row.*")

    def _rows_with(self, leaders: DataFrame) -> DataFrame:
        """Join each row to its set's ``leader``, falling back to the row's own key."""
        rows = self._rows.select(*FINGERPRINT_COLUMNS, "doc_id", "text_hash", "size")
        joined = salted_join(rows, leaders, FINGERPRINT_COLUMNS, ["doc_id"], "left")
        return joined.withColumn("leader", F.coalesce("leader", _row_key()))

    def _component_leaders(self) -> DataFrame:
        sets = _with_roots(self._sets, self._roots())
        leaders = sets.groupBy("root").agg(F.min("first").alias("leader"))
        return materialize(
            sets.join(leaders, "root").select(*FINGERPRINT_COLUMNS, "leader")
        )

    def _roots(self) -> DataFrame:
        """Compute connected components, skipping sets that are already known to be connected.

        The first pass compares each group with only the first group of a paired family, which is
        sufficient unless a family has several groups. That resolves most of such a family's sets,
        and a second pass compares the rest against all of its groups.
        """
        groups = self._groups(self._candidates, spanning=True)
        roots = connected_components(
            self._links(groups, groups.where("part = 0"), spanning=True)
        )
        split_families = groups.where("part > 0").select("family").distinct()
        if split_families.isEmpty():
            return roots

        endpoints = self._family_pairs.withColumn(
            "end", F.explode(F.array("family", "other_family"))
        )
        affected_families = (
            _explode_families(endpoints.join(split_families.toDF("end"), "end"))
            .union(split_families)
            .distinct()
        )
        groups = self._groups(
            self._settled(materialize(affected_families), roots), spanning=True
        )
        links = self._links(groups, groups, spanning=True)
        return connected_components(links.select("left", "right").union(roots))

    def _settled(self, families: DataFrame, roots: DataFrame) -> DataFrame:
        """Mark sets as ``settled`` if they are in their family's largest component or dissimilar."""
        sets = _with_roots(self._sets.join(families, "family"), roots)
        component_sizes = sets.groupBy("family", "root").count()
        largest_components = component_sizes.groupBy("family").agg(
            F.max(F.struct("count", "root")).alias("largest")
        )
        dissimilar_sets = find_dissimilar_sets(
            self._rows.join(families, "family"), self._similarity
        )
        settled = F.when(F.col("root") == F.col("largest.root"), F.col("root"))
        settled = settled.when(F.col("is_distant"), _DISTANT).otherwise(_UNSETTLED)
        return materialize(
            sets.join(largest_components, "family")
            .join(
                dissimilar_sets.withColumn("is_distant", F.lit(True)),
                FINGERPRINT_COLUMNS,
                "left",
            )
            .withColumns({"settled": settled, "is_paired": F.lit(True)})
        )

    def _groups(self, sets: DataFrame, spanning: bool) -> DataFrame:
        """Hash-partition sets into bounded groups per family and ``settled``, and read their texts.

        Each group carries its internal ``links``, and retains its ``sets`` only if it may be
        compared with another group.
        """
        similarity = self._similarity
        group_keys = ["family", "settled"]
        load = F.sum(F.greatest("size", F.lit(_TYPICAL_SET_SIZE))) / (
            self._group_sets * _TYPICAL_SET_SIZE
        )
        assignments = sets.join(
            sets.groupBy(*group_keys).agg(F.ceil(load).alias("parts")), group_keys
        ).selectExpr(
            *group_keys,
            "pmod(xxhash64(set_id), parts) as part",
            "is_paired or parts > 1 as meets_others",
            "set_id",
            "first",
        )

        @F.arrow_udf(f"struct<links: {_LINKS_SCHEMA}, sets: {_SET_GROUP_SCHEMA}>")
        def pack_groups(member_lists: pa.Array) -> pa.Array:
            groups = [
                _build_set_group(members.values, similarity) for members in member_lists
            ]
            links = _compare_groups(groups, groups, similarity, spanning)
            return to_struct_array(links=links, sets=_groups_to_arrow(groups))

        return materialize(
            self._documents.select(
                _document_key().alias("first"), sanitize_text("text").alias("text")
            )
            .join(broadcast_if_fits(materialize(assignments)), "first")
            .groupBy(*group_keys, "part", "meets_others")
            .agg(F.collect_set(F.struct("set_id", "text")).alias("members"))
            .withColumn("group", pack_groups("members"))
            .select(*group_keys, "part", "meets_others", "group.*")
            .withColumn("sets", F.when(F.col("meets_others"), F.col("sets")))
        )

    def _links(
        self, groups: DataFrame, probe_groups: DataFrame, spanning: bool
    ) -> DataFrame:
        """Find links within groups, and from ``probe_groups`` to their own and paired families."""
        columns = ["family", "settled", "part", "sets"]
        comparable_groups = groups.where("meets_others").select(columns)
        distinct_keys = comparable_groups.select("family", "settled").distinct()
        other_groups = comparable_groups.toDF(*[f"other_{name}" for name in columns])
        cross_group_links = (
            self._family_pairs.union(
                distinct_keys.select("family").distinct().select("family", "family")
            )
            .join(distinct_keys, "family")
            .join(distinct_keys.toDF("other_family", "other_settled"), "other_family")
            .where(f"settled = {_UNSETTLED} or settled != other_settled")
            .join(
                probe_groups.where("meets_others").select(columns),
                ["family", "settled"],
            )
            .join(other_groups, ["other_family", "other_settled"])
            .where(
                "array(family, settled, part) < array(other_family, other_settled, other_part)"
            )
            .select(self._compared("sets", "other_sets", spanning))
        )
        within_group_links = groups.where(F.col("settled") == _UNSETTLED).select(
            "links"
        )
        return (
            within_group_links.union(cross_group_links)
            .select(F.inline_outer("links"))
            .dropna(subset="left")
        )

    def _compared(self, left_col: str, right_col: str, spanning: bool) -> Column:
        similarity = self._similarity

        @F.arrow_udf(_LINKS_SCHEMA)
        def compare(left_groups: pa.Array, right_groups: pa.Array) -> pa.Array:
            return _compare_groups(
                _groups_from_arrow(left_groups),
                _groups_from_arrow(right_groups),
                similarity,
                spanning,
            )

        return compare(left_col, right_col)


def _explode_families(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("family", "other_family")).alias("family"))


def _row_key(text_hash: Column | None = None) -> Column:
    """Build the key that identifies a row. Keys sort by id, with nulls last."""
    text_hash = (
        F.col("text_hash") if text_hash is None else text_hash.alias("text_hash")
    )
    return F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", text_hash)


def _document_key() -> Column:
    return _row_key(F.xxhash64("text"))


def _with_roots(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots.toDF("set_id", "root"), "set_id", "left")
    return joined.withColumn("root", F.coalesce("root", "set_id"))


def _build_set_group(
    members: pa.StructArray, similarity: ShingleSimilarity
) -> SetGroup:
    ids, texts = members.flatten()
    return SetGroup.of(ids.to_numpy(), *similarity.sets(texts.cast(pa.string())))


def _groups_to_arrow(groups: list[SetGroup]) -> pa.StructArray:
    fields = [
        to_list_array(np.concatenate(rows), list(map(len, rows)))
        for rows in zip(*groups)
    ]
    return pa.StructArray.from_arrays(fields, SetGroup._fields)


def _groups_from_arrow(column: pa.StructArray) -> list[SetGroup]:
    fields = [
        np.split(list_array.values.to_numpy(), list_array.offsets.to_numpy())[1:-1]
        for list_array in column.flatten()
    ]
    return list(map(SetGroup, *fields))


def _compare_groups(
    left_groups: list[SetGroup],
    right_groups: list[SetGroup],
    similarity: ShingleSimilarity,
    spanning: bool,
) -> pa.Array:
    """Return the links for each pair of groups.

    If ``spanning``, reduce the links to one star graph per connected component.
    """

    def find_links(left: SetGroup, right: SetGroup) -> tuple[np.ndarray, ...]:
        overlaps = left.overlaps(right)
        is_linked = overlaps >= similarity.least_overlap(
            left.sizes[:, None], right.sizes
        )
        if left is right:
            is_linked &= left.ids[:, None] < right.ids
        left_idx, right_idx = np.nonzero(is_linked)
        if spanning:
            nodes, roots = local_components(left.ids[left_idx], right.ids[right_idx])
            return nodes, roots, np.full(len(nodes), np.nan)
        intersection = overlaps[left_idx, right_idx]
        union = left.sizes[left_idx] + right.sizes[right_idx] - intersection
        return left.ids[left_idx], right.ids[right_idx], intersection / union

    links = list(map(find_links, left_groups, right_groups))
    left_ids, right_ids, jaccard = map(np.concatenate, zip(*links))
    counts = [len(ids) for ids, _, _ in links]
    return to_list_array(
        to_struct_array(left=left_ids, right=right_ids, jaccard=jaccard), counts
    )
