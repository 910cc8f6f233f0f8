"""Identify expressed loci from alignments alone, without an annotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from readspark.config import Splicing
from readspark.operators.components import components
from readspark.operators.coverage import CONTIG_KEYS
from readspark.operators.genes import fpkm
from readspark.operators.hits import FRAGMENT_KEYS, explode_blocks, extract_hits
from readspark.operators.intervals import (
    index_intervals,
    get_indexed_intervals,
    merge_intervals,
    overlap_join,
    with_previous_interval,
)
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import measure


def transcribed_loci(
    alignments: DataFrame, max_gap: int = Splicing.max_intron
) -> DataFrame:
    """Return each experiment's loci with their FPKM.

    A locus is a connected component of coverage islands linked by fragments within `max_gap`. Linking
    each of a fragment's islands to the previous one yields the same components as linking all pairs.
    """
    hits = extract_hits(alignments, secondary=False)
    blocks = explode_blocks(hits, *FRAGMENT_KEYS)
    island_index = index_intervals(
        merge_intervals(blocks, CONTIG_KEYS).select(*CONTIG_KEYS, "start", "end")
    )
    fragment_islands = measure(
        overlap_join(blocks, island_index, CONTIG_KEYS)
        .selectExpr(*CONTIG_KEYS, "qname", "target_start AS start", "target_end AS end")
        .distinct()
    ).rows
    edges = with_previous_interval(
        fragment_islands, [*CONTIG_KEYS, "qname"], max_gap
    ).selectExpr(*CONTIG_KEYS, "start AS a", "previous.start AS b")
    component_roots = measure(
        components(edges, CONTIG_KEYS).withColumnRenamed("node", "start")
    )

    def group_by_locus(df: DataFrame) -> GroupedData:
        joined = broadcast_or_salted_join(
            df, component_roots, [*CONTIG_KEYS, "start"], "left"
        )
        return joined.groupBy(
            *CONTIG_KEYS, expr("coalesce(root, start) AS locus_start")
        )

    loci = group_by_locus(get_indexed_intervals(island_index)).agg(
        expr("max(end) AS locus_end"),
        expr("count(*) AS n_islands"),
        expr("sum(end - start) AS covered_len"),
    )
    counts = group_by_locus(fragment_islands).agg(
        expr("count(DISTINCT qname) AS n_fragments")
    )
    totals = measure(
        fragment_islands.groupBy("experiment").agg(
            expr("count(DISTINCT qname) AS total")
        )
    )
    return (
        loci.join(counts, [*CONTIG_KEYS, "locus_start"])
        .join(totals.lookup, "experiment")
        .selectExpr("*", f"{fpkm('n_fragments', 'covered_len', 'total')} AS fpkm")
        .drop("total")
    )
