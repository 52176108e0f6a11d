"""A Jaccard self-join on word shingles, with adaptive prefix filtering.

With all sets sorted in one global order, rarest shingle first, two similar sets share a shingle in
their prefixes. If both prefixes are extended by ``m - 1``, they share ``m``. Each document uses the
``m`` that minimizes the estimated cost of filtering and verifying its candidates, following Wang,
Li and Feng, "Can we beat the prefix filtering?" (2012). A candidate pair is generated from its
first match and must have ``m`` matches in the extended prefixes before its full sets are compared.

Shingles are compared by 64-bit hashes. Nothing else is approximate, and nothing is capped.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    lit,
    min_by,
    size,
    when,
    xxhash64,
)

from tallyrail.llm.components import connected_components, with_component
from tallyrail.llm.frames import WorkingTables, select_document_texts
from tallyrail.llm.shingles import build_shingle_sets

# Upper bound on the number of matches a prefix is extended to require.
MAX_MATCHES = 16

# Posting lists are joined in full once that yields at most this many pairs per posting.
PAIRS_PER_POSTING = 4

# A posting list that yields more pairs than this is salted to spread it across tasks.
PAIRS_PER_TILE = 1_000_000


def near_duplicate_classes(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative`` per document.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A document's shingles are its
    distinct n-grams of ``shingle_words`` words, or a single shingle of all its words if it has
    fewer. Two documents share an edge if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and ``representative`` is the
    minimum id with an identical shingle set.

    Null or empty texts have no shingles and no edges, and long texts are not truncated. Rows with
    a null id are dropped, and rows that share an id are deduplicated by keeping the maximum text.
    Empty input produces empty output. Other columns are ignored.

    Pairs that are already known to be connected are never generated, so the cost of a cluster of
    near duplicates is roughly linear in its size.
    """
    join = _PrefixJoin.of(documents, threshold, shingle_words)
    labeled = with_component(
        join.members, "representative", join.components(), "component_id"
    )
    return labeled.selectExpr(
        "doc_id", "size as n_shingles", "component_id", "representative"
    )


def similar_pairs(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all edges (doc_id, other_id, jaccard) between representatives, and the membership.

    Uses the same rules as ``near_duplicate_classes``. ``doc_id`` is the smaller id of a pair. The
    membership (doc_id, representative) maps each document to its representative. A cluster of near
    duplicates has quadratically many edges, so use this only when classes are not sufficient.
    """
    join = _PrefixJoin.of(documents, threshold, shingle_words)
    postings = join.postings(join.sets.withColumn("component", col("doc_id")))
    edges = join.verified(
        join.across_components(postings, join.open_lists(postings, 0)[0])
    )
    ordered = edges.selectExpr(
        "least(a, b) as doc_id", "greatest(a, b) as other_id", "jaccard"
    )
    return ordered, join.members.select("doc_id", "representative")


def choose_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Choose the required ``matches`` and ``prefix`` length for each set that can match another.

    Every other document in the posting lists of the shortest prefix is a candidate and costs one
    prefix comparison. Of those in the posting lists of the extended prefix, about one in
    ``matches`` squared is assumed to pass and costs one full set comparison. Frequent shingles are
    not selective, so prefixes are not extended into them. ``oddness`` is the mean inverse document
    frequency (1 / count) of a set's shingles.
    """
    numer, denom = threshold.as_integer_ratio()
    sized = sets.withColumn(
        "overlap", expr(f"({numer} * size + {denom - 1}) div {denom}")
    )
    eligible = sized.withColumn("spare", expr("int(size(shared) - overlap)")).filter(
        "spare >= 0"
    )
    hits_sql = "aggregate(slice(shared, {}, {}), 0D, (sum, shingle) -> sum + shingle.count - 1)".format
    filter_cost = f"(basic + {hits_sql('spare + 1', 1)}) * (spare + m)"
    cost = f"{filter_cost} + (basic + {hits_sql('spare + 1', 'm')}) / (m * m) * size"
    m_values = f"sequence(1, int(least(overlap, {MAX_MATCHES})))"
    best_m = (
        f"array_min(transform({m_values}, m -> named_struct('cost', {cost}, 'm', m))).m"
    )
    with_matches = eligible.withColumn("basic", expr(hits_sql(1, "spare"))).withColumn(
        "matches", expr(best_m)
    )
    idf_sum = (
        "aggregate(shared, double(size - size(shared)), (sum, s) -> sum + 1 / s.count)"
    )
    return with_matches.selectExpr(
        *(
            "doc_id",
            "size",
            "shared.shingle as shingles",
            "matches",
            "spare + matches as prefix",
        ),
        f"{idf_sum} / size as oddness",
    )


@dataclass(frozen=True)
class _PrefixJoin:
    """The stages of the join. In posting pairs, ``x`` is the probe side, ``y`` the index side."""

    tables: WorkingTables
    members: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, documents: DataFrame, threshold: float, shingle_words: int) -> Self:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        tables = WorkingTables(documents.sparkSession, "near-duplicates")
        members, sets = build_shingle_sets(
            select_document_texts(documents), shingle_words, tables
        )
        sets = tables.save("sets", choose_prefixes(sets, exact_threshold))
        tables.discard("counted")
        return cls(tables, members, sets, exact_threshold)

    def components(self) -> DataFrame:
        """Compute connected components without generating pairs within a known component.

        While the posting lists would yield many pairs, each is joined only to one of its members,
        its leader. This connects most of a near-duplicate cluster in one iteration. Once few
        cross-component pairs remain, or two iterations have not halved them, all are joined.
        """
        components = self.sets.selectExpr(
            "doc_id as vertex", "doc_id as component"
        ).limit(0)
        pair_counts = []
        for iteration in count():
            postings = self.postings(with_component(self.sets, "doc_id", components))
            posting_lists, n_pairs, n_postings = self.open_lists(postings, iteration)
            pair_counts.append(n_pairs)
            is_last = (
                n_pairs <= PAIRS_PER_POSTING * n_postings
                or iteration > 1
                and n_pairs > pair_counts[-3] / 2
            )
            if n_pairs:
                generate_pairs = (
                    self.across_components if is_last else self.with_leaders
                )
                edges = self.verified(generate_pairs(postings, posting_lists)).select(
                    "a", "b"
                )
                components = connected_components(components.union(edges))
            if is_last:
                self.tables.discard("sets", "postings", "groups", "lists")
                return components

    def postings(self, sets: DataFrame) -> DataFrame:
        """Build the inverted index, with a row per shingle that can be a pair's first match.

        ``reach`` is an upper bound on the overlap if that shingle is the first match.
        ``is_indexed`` marks postings whose bound is enough to match a set of equal or larger size.
        """
        explode_sql = (
            "posexplode(slice(shingles, 1, prefix - matches + 1)) as (place, shingle)"
        )
        rows = (
            sets.withColumn("shared", size("shingles"))
            .selectExpr("*", explode_sql)
            .selectExpr(
                "shingle",
                "doc_id",
                "component",
                "size",
                "oddness",
                "shared - place as reach",
            )
        )
        is_indexed = self._is_enough("reach", "2 * size")
        return self.tables.save("postings", rows.withColumn("is_indexed", is_indexed))

    def open_lists(
        self, postings: DataFrame, iteration: int
    ) -> tuple[DataFrame, float, int]:
        """Return the posting lists that span components, and their total pair and posting counts.

        The first iteration picks the member with the lowest ``oddness`` as leader, because near
        duplicates resemble their original more than each other. Later iterations pick at random.
        """
        noise = xxhash64("doc_id", lit(iteration)) / 2.0**64
        score = when(
            col("is_indexed"),
            noise if iteration else col("oddness") * (1 + noise / 1e6),
        )
        groups = postings.groupBy("shingle", "component").agg(
            expr("double(count(1)) as entries"),
            expr("double(count_if(is_indexed)) as indexed"),
            F.min(score).alias("lot"),
            min_by("doc_id", score).alias("leader"),
        )
        # All postings join to other components' summaries; indexed ones also join to their members.
        summary_pairs = (
            "sum(entries) * sum(sign(indexed)) - sum(entries * sign(indexed))"
        )
        member_pairs = "sum(indexed) * sum(indexed) - sum(indexed * indexed)"
        posting_lists = groups.groupBy("shingle").agg(
            expr(f"greatest({summary_pairs}, {member_pairs}) as pairs"),
            expr("sum(entries) as entries"),
            expr("min_by(leader, lot) as leader"),
        )
        totals = "array(coalesce(sum(pairs), 0), coalesce(sum(entries), 0))"
        posting_lists, totals = self.tables.save_counting(
            "lists", posting_lists.filter("pairs > 0"), totals
        )
        return posting_lists, *totals

    def with_leaders(self, postings: DataFrame, posting_lists: DataFrame) -> DataFrame:
        """Pair each posting with its list's leader, if they are in different components."""
        leader_keys = posting_lists.selectExpr("shingle", "leader as doc_id")
        leaders = postings.join(leader_keys, ["shingle", "doc_id"], "left_semi")
        pairs = postings.alias("x").join(leaders.alias("y"), "shingle")
        return pairs.filter("x.component != y.component")

    def across_components(
        self, postings: DataFrame, posting_lists: DataFrame
    ) -> DataFrame:
        """Pair each posting with its list's indexed postings of smaller sets in other components.

        Postings are first joined to per-component summaries to prune components they cannot match.
        """
        tiles = expr(f"int(least(ceil(pairs / {PAIRS_PER_TILE}), entries)) as tiles")
        active = postings.join(posting_lists.select("shingle", tiles), "shingle")
        groups = active.filter("is_indexed").groupBy("shingle", "component", "tiles")
        groups = groups.agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
        groups = groups.selectExpr("*", "explode(sequence(0, tiles - 1)) as tile")

        probes = active.withColumn("tile", expr("pmod(hash(doc_id), tiles)")).alias("x")
        joined = probes.join(
            self.tables.save("groups", groups).alias("y"), ["shingle", "tile"]
        )
        joined = joined.filter(
            "x.component != y.component and x.size >= y.size"
        ).filter(self._may_match())
        pruned = joined.select(
            "shingle", "y.component", "x.doc_id", "x.size", "x.reach"
        )
        indexed = postings.filter("is_indexed").alias("y")
        pairs = pruned.alias("x").join(indexed, ["shingle", "component"])
        return pairs.filter(
            "x.size > y.size or x.size = y.size and x.doc_id > y.doc_id"
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the edges (a, b, jaccard) that pass the prefix filter and meet the threshold."""
        id_pairs = (
            pairs.filter(self._may_match())
            .selectExpr("x.doc_id as a", "y.doc_id as b")
            .distinct()
        )
        prefix_overlaps = self._with_overlap(
            id_pairs, "slice(shingles, 1, prefix)", "matches"
        )
        candidates = prefix_overlaps.filter(
            "common >= least(matches_a, matches_b)"
        ).select("a", "b")
        full_overlaps = self._with_overlap(candidates, "shingles", "size")
        edges = full_overlaps.filter(self._is_enough("common", "size_a + size_b"))
        return edges.selectExpr(
            "a", "b", "common / (size_a + size_b - common) as jaccard"
        )

    def _with_overlap(self, pairs: DataFrame, shingles: str, metric: str) -> DataFrame:
        """Add the intersection size of ``shingles`` as ``common``, and each side's ``metric``."""
        for side in ("a", "b"):
            exprs = (
                f"doc_id as {side}",
                f"{shingles} as set_{side}",
                f"{metric} as {metric}_{side}",
            )
            pairs = pairs.join(self.sets.selectExpr(*exprs), side)
        return pairs.withColumn("common", size(array_intersect("set_a", "set_b")))

    def _may_match(self) -> Column:
        return self._is_enough("least(x.reach, y.reach)", "x.size + y.size")

    def _is_enough(self, overlap: str, size_sum: str) -> Column:
        """Check if ``overlap`` meets the threshold for two sets whose sizes total ``size_sum``."""
        numer, denom = self.threshold.as_integer_ratio()
        return expr(f"{numer + denom}L * {overlap} >= {numer}L * ({size_sum})")
